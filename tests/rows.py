"""Builders for small, valid input rows, so each test sets only the fields it needs."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.schemas import DAILY_ENTRY, DAILY_RECORD, DETAIL_ARRAY_FIELDS
from reelmart.sources.datasets import SCHEMAS

NOON = datetime(2025, 10, 1, 12, tzinfo=UTC)


def frame(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the named dataset's schema. Omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
    )


def create_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def values(df: DataFrame, *columns: Column | str) -> list:
    """Collect the columns as sorted tuples, or scalars for a single column. Nulls sort first."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def inject_task_failure(df: DataFrame, column: str, trigger_value: object) -> DataFrame:
    """Return the same rows, but fail any task that encounters ``trigger_value`` in ``column``."""
    failing_col = F.when(
        F.col(column) == trigger_value, F.raise_error("lost midway")
    ).otherwise(F.col(column))
    return df.repartition(4).withColumn(column, failing_col)


def daily_row(
    code: str | None, day: str = "20251001", load_dt: str = "2025-10-01", **others
) -> dict:
    return {"moviecd": code, "showrange": f"{day}~{day}", "load_dt": load_dt, **others}


def weekly_row(
    code: str, week: str | None = "202540", load_dt: str = "20251005", **others
) -> dict:
    date_range = {"startrange": "2025-09-29", "endrange": "2025-10-05"}
    return {
        "moviecd": code,
        "yearweektime": week,
        "load_dt": load_dt,
        **date_range,
        **others,
    }


def movie(code: str, **others) -> dict:
    """Build a movie details row. Pass array fields as plain lists of names."""
    for name, field in DETAIL_ARRAY_FIELDS.items():
        if others.get(name):
            others[name] = [{field: value} for value in others[name]]
    return {"moviecd": code, **others}


def entry(code: str | None, **others) -> dict:
    return {
        **dict.fromkeys(DAILY_ENTRY, "1"),
        "movieCd": code,
        "openDt": "2025-09-24",
        **others,
    }


def answer(response_id: int, body: dict | str | None, **others) -> dict:
    """Build an API response row with its own request ID. Higher IDs have later fetch times."""
    return {
        "response_id": response_id,
        "request_id": response_id,
        "target_dt": "20251001",
        "week_gb": "0",
        "fetched_at": NOON + timedelta(minutes=response_id),
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **others,
    }


def daily_response(response_id: int, day: str, *entries: dict, **others) -> dict:
    chart = {
        "boxofficeType": "daily",
        "showRange": f"{day}~{day}",
        "dailyBoxOfficeList": entries,
    }
    return answer(
        response_id, {"boxOfficeResult": chart}, **{"target_dt": day, **others}
    )


def weekly_response(response_id: int, *entries: dict, **others) -> dict:
    chart = {
        "boxofficeType": "weekly",
        "showRange": "20250929~20251005",
        "yearWeekTime": "202540",
        "weeklyBoxOfficeList": entries,
    }
    return answer(response_id, {"boxOfficeResult": chart}, **others)


def detail_response(response_id: int, code: str, info: dict | None, **others) -> dict:
    return answer(
        response_id, {"movieInfoResult": {"movieInfo": info}}, movie_cd=code, **others
    )


def csv_line(code: str, **others: str) -> str:
    return ",".join(
        {**dict.fromkeys(DAILY_RECORD, "1"), "movieCd": code, **others}.values()
    )


def landed_file(file_id: int, object_key: str, day: str, *lines: str) -> dict:
    """Build a row for one version of a landed CSV file. Higher IDs have later landing times."""
    return {
        "file_id": file_id,
        "object_key": object_key,
        "target_dt": day,
        "landed_at": NOON + timedelta(minutes=file_id),
        "file_text": "\n".join([",".join(DAILY_RECORD), *lines, ""]),
    }
