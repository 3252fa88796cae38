"""End-to-end backfill from saved API responses to the star schema."""

from pyspark.sql import DataFrame

from reelmart.feeds.responses import Dates
from reelmart.plans import chart_loads, detail_loads, refresh
from reelmart.plans.chart_loads import LoadReport
from reelmart.plans.detail_loads import DetailReport
from reelmart.runtime import run_concurrently
from reelmart.sources.warehouse import Warehouse


def backfill(
    warehouse: Warehouse,
    daily_responses: DataFrame,
    weekly_responses: DataFrame,
    detail_responses: DataFrame,
    dates: Dates = None,
) -> dict[str, LoadReport | DetailReport]:
    """Load all three feeds, publish the staging views and rebuild the marts.

    Every stage is idempotent: it overwrites its own output or appends only missing rows. Rerun
    the backfill to resume after an interruption.
    """
    daily_report, weekly_report, detail_report = run_concurrently(
        warehouse.spark,
        lambda: chart_loads.load_daily_responses(warehouse, daily_responses, dates),
        lambda: chart_loads.load_weekly_responses(warehouse, weekly_responses, dates),
        lambda: detail_loads.add_new_movies(
            warehouse, daily_responses, detail_responses, dates
        ),
    )
    refresh.publish_staging(warehouse)
    refresh.rebuild_marts(warehouse)
    return {"daily": daily_report, "weekly": weekly_report, "details": detail_report}
