"""Schemas for the API records, the raw tables and the star schema.

Fields use three naming conventions: camelCase in the API's JSON and CSV headers (``salesAmt``),
lowercase in raw tables (``salesamt``) and snake_case in models (``sales_amt``). The latter two are
derived from the API names declared here.
"""

import re

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
PERCENT = DecimalType(18, 2)
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

Fields = dict[str, DataType]


def struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def snake_case(name: str) -> str:
    """Convert a camelCase API field name to snake_case."""
    return re.sub("([A-Z])", r"_\1", name).lower()


def raw_fields(fields: Fields) -> Fields:
    """Rename API fields to the lowercase names used by raw tables."""
    return {name.lower(): dtype for name, dtype in fields.items()}


def model_fields(fields: Fields) -> Fields:
    """Rename API fields to the snake_case names used by models."""
    return {snake_case(name): dtype for name, dtype in fields.items()}


# Chart entry fields in API response order, with their storage types.
DAILY_ENTRY: Fields = {
    "rnum": INT,
    "rank": INT,
    "rankInten": INT,
    "rankOldAndNew": TEXT,
    "movieCd": TEXT,
    "movieNm": TEXT,
    "openDt": TEXT,
    "salesAmt": BIGINT,
    "salesShare": PERCENT,
    "salesInten": BIGINT,
    "salesChange": PERCENT,
    "salesAcc": BIGINT,
    "audiCnt": INT,
    "audiInten": INT,
    "audiChange": PERCENT,
    "audiAcc": BIGINT,
    "scrnCnt": INT,
    "showCnt": INT,
}
WEEKLY_ENTRY: Fields = {**DAILY_ENTRY, "audiCnt": BIGINT, "audiInten": BIGINT}

DAILY_HEADERS: Fields = {"boxofficeType": TEXT, "showRange": TEXT}
WEEKLY_HEADERS: Fields = {**DAILY_HEADERS, "yearWeekTime": TEXT}

DAILY_RECORD: Fields = {**DAILY_HEADERS, **DAILY_ENTRY, "load_dt": TEXT}
WEEKLY_RECORD: Fields = {
    **WEEKLY_HEADERS,
    **WEEKLY_ENTRY,
    "startRange": TEXT,
    "endRange": TEXT,
    "load_dt": TEXT,
}

# Maximum widths of chart string columns in UTF-8 bytes. Longer values fail the load.
CHART_COLUMN_WIDTHS = {"boxofficetype": 50, "rankoldandnew": 10, "movienm": 256}
DEFAULT_CHART_COLUMN_WIDTH = 20

# Maximum widths of movie detail string fields in UTF-8 bytes. Longer values are truncated.
DETAIL_COLUMN_WIDTHS = {
    "movieCd": 20,
    "movieNm": 256,
    "movieNmEn": 256,
    "movieNmOg": 256,
    "showTm": 10,
    "prdtYear": 4,
    "openDt": 8,
    "prdtStatNm": 50,
    "typeNm": 50,
}

# Maps each movie detail array to the single field retained from its elements.
DETAIL_ARRAY_FIELDS = {
    "nations": "nationNm",
    "genres": "genreNm",
    "directors": "peopleNm",
    "actors": "peopleNm",
}

DETAIL_RECORD: Fields = {
    **dict.fromkeys(DETAIL_COLUMN_WIDTHS, TEXT),
    **{
        name: ArrayType(struct(**{field: TEXT}))
        for name, field in DETAIL_ARRAY_FIELDS.items()
    },
}

DAILY_BOXOFFICE = struct(**raw_fields(DAILY_RECORD))
WEEKLY_BOXOFFICE = struct(**raw_fields(WEEKLY_RECORD))
MOVIE_DETAILS = struct(**raw_fields(DETAIL_RECORD))


def get_chart_column_width(column: str) -> int:
    """Return the maximum width in UTF-8 bytes of a string column in a raw chart table."""
    return CHART_COLUMN_WIDTHS.get(column, DEFAULT_CHART_COLUMN_WIDTH)


def _get_measure_fields(fields: Fields) -> Fields:
    non_measures = ("rnum", "movieCd", "movieNm", "openDt")
    return model_fields(
        {name: dtype for name, dtype in fields.items() if name not in non_measures}
    )


MEASURES = tuple(_get_measure_fields(DAILY_ENTRY))

DIM_MOVIE: Fields = {
    "movie_cd": TEXT,
    "movie_nm": TEXT,
    "movie_nm_en": TEXT,
    "prdt_year": INT,
    "show_tm": INT,
    "open_dt": DATE,
    "prdt_stat_nm": TEXT,
    "type_nm": TEXT,
    "genre_nm": TEXT,
    "nation_nm": TEXT,
}

DAILY_FACT: Fields = {
    "dt": DATE,
    "movie_cd": TEXT,
    "movie_nm": TEXT,
    **_get_measure_fields(DAILY_ENTRY),
    "genre_nm": TEXT,
    "nation_nm": TEXT,
}

WEEKLY_FACT: Fields = {
    "year_week_time": TEXT,
    "movie_cd": TEXT,
    "movie_nm": TEXT,
    "week_start_dt": DATE,
    "week_end_dt": DATE,
    "week_center_dt": DATE,
    **_get_measure_fields(WEEKLY_ENTRY),
    "genre_nm": TEXT,
    "nation_nm": TEXT,
}
