"""Tests for the physical plan properties that scalability depends on."""

import re
from datetime import date

import pytest

from reelmart import catalogue
from reelmart.plans import refresh, tables
from tests.rows import values

QUERIES = catalogue.queries()
LAZY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("models", "feeds", "quality", "reports")
    and name
    not in ("collaboration_groups", "duplicate_movie_groups", "people_influence")
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_udf_cross_join_or_global_window(spark, awkward_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )


@pytest.mark.parametrize("name", ["stg_daily_boxoffice", "stg_weekly_boxoffice"])
def test_staging_deduplicates_before_its_only_shuffle(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    operators = re.findall(r"^\(\d+\) (WindowGroupLimit|Exchange)", plan, re.MULTILINE)
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_rank_rebuild_does_not_deduplicate_on_every_pass(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["chart_rank_rebuild"](spark, awkward_dir))
    assert not re.search("WindowGroupLimit|load_dt", plan)


def test_report_prunes_unused_columns(spark, awkward_dir, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", plan_of(QUERIES["rank_transitions"](spark, awkward_dir))
    )
    assert "rank:" in read_schema
    assert "movienm" not in read_schema


@pytest.mark.parametrize(
    "name", ["flatten_daily_chart", "project_movie_detail", "weekend_share"]
)
def test_response_body_is_parsed_once(spark, awkward_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    element_types = re.findall(
        r"from_json\(StructField\(documents,ArrayType\((\w+)", plan
    )
    # The string fallback parser runs only on documents where the typed parser hit a schema mismatch.
    assert sorted(element_types) == ["StringType", "StructType"]


@pytest.mark.parametrize(
    "name", ["manifest_audit", "flatten_daily_chart", "extract_movie_codes"]
)
def test_exploded_rows_exclude_source_array(spark, awkward_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    (passthrough_columns,) = re.findall(
        r"Arguments: (?:inline|posexplode)\(.*\), \[(.*?)\]", plan
    )
    assert not re.search("(manifest|envelope|entries)#", passthrough_columns)


def test_incremental_filters_are_pushed_down(spark, awkward_dir, plan_of):
    daily_df = refresh.days_after(
        QUERIES["stg_daily_boxoffice"](spark, awkward_dir), date(2026, 2, 7)
    )
    weekly_df = refresh.weeks_after(
        QUERIES["stg_weekly_boxoffice"](spark, awkward_dir), "202606"
    )
    assert "GreaterThan(showrange,20260207)" in plan_of(daily_df)
    assert "GreaterThan(yearweektime,202606)" in plan_of(weekly_df)


def test_read_applies_partition_pruning(warehouse, plan_of):
    df = warehouse.table(tables.DAILY_FACT).read(["2026-02-07"])
    assert values(df) == []
    assert re.search("PartitionFilters: .*2026-02-07", plan_of(df))
