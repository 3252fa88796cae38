"""Generate a small, randomized dataset with many malformed and edge-case values.

All data here is synthetic, including the corrupted text.
"""

import csv
import io
import json
import random
import unicodedata
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart.feeds.charts import DAILY, WEEKLY, ChartFeed
from reelmart.schemas import DETAIL_ARRAY_FIELDS, PERCENT, TEXT
from reelmart.sources.datasets import SCHEMAS

FIRST_DAY = date(2026, 1, 26)
NUM_DAYS = 21
START_TIME = datetime(2026, 1, 26, 14, 59, 59, 999_999, tzinfo=UTC)

MOVIE_CODES = [f"{i:04d}" for i in range(24)]
EDGE_CASE_CODES = [None, "", " 0001", "a", "A", "코드"]
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
NFD_TITLE = unicodedata.normalize("NFD", "가을\N{IDEOGRAPHIC SPACE}바다")
TITLES = ["Autumn Sea", "autumn  sea", "가을 바다", NFD_TITLE, "Ember"]
EDGE_CASE_TITLES = [
    None,
    "",
    " ",
    ' "a", b ',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\",
    '"',
    "#🎬",
]
PEOPLE = [f"person {i}" for i in range(40)]
NAMES_BY_FIELD = {
    "nations": ["한국", "France", "Drama"],
    "genres": ["Drama", "SF", "코미디", "Horror"],
    "directors": PEOPLE[:12],
    "actors": PEOPLE,
}
EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "N/A",
        "1,000",
        "12.0",
        "12.7",
        " 5 ",
        "\t5",
        "+5",
        "007",
        "-0",
        "1e3",
        "0.125",
    ),
    *(
        "-0.005",
        "2147483648",
        "9223372036854775808",
        "9999999999999999.995",
        "١٢",
        "5\n",
    ),
    *(None, 12, 12.0, 12.5, 12345678.0, True, [1], {"a": 1}),
]
EDGE_CASE_CSV_FIELDS = [
    *("", " 5", "5.", ".5", "12.0", "x", "+5"),
    *("2147483648", "9" * 40, "0.005", "5\n", "한" * 7),
]
EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "20260230",
    "2026-02-30",
    "2026-2-3",
    "00000101",
    "20260203x",
    "미정",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>",
    "{'a': 1}",
    '"{}"',
    "[{}]",
    '{"a": 1} {"a": 2}',
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, alternatives, probability=0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def day(self) -> date:
        return FIRST_DAY + timedelta(
            self.choice([n for n in range(NUM_DAYS) if n != 9])
        )

    def code(self):
        return self.mostly(
            self.mostly(self.choice(MOVIE_CODES), MOVIE_CODES[:1], 1 / 3),
            EDGE_CASE_CODES,
        )

    def moment(self) -> datetime:
        return START_TIME + timedelta(
            minutes=20 * self.randrange(12), microseconds=self.randrange(2)
        )

    def without_some(self, record: dict, drop_rate: float) -> dict:
        return {
            key: value for key, value in record.items() if self.random() >= drop_rate
        }

    def spoiled(self, payload: dict) -> str | None:
        text = json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return self.mostly(
            text,
            [*EDGE_CASE_BODIES, text[:-9], text + "}", text + " x", f" {text}\n"],
            0.2,
        )

    def answer(self, response_id: int, payload: dict) -> dict:
        status = self.mostly(200, [None, 304, 399, 400, 503], 0.15)
        return {
            "response_id": response_id,
            "fetched_at": self.moment(),
            "http_status": status,
            "body": self.spoiled(payload),
        }


def _record(rng: _RandomDataGenerator, feed: ChartFeed) -> dict:
    day = rng.day()
    start_date = day - timedelta(day.weekday()) if feed.is_weekly else day
    end_date = start_date + timedelta(6) if feed.is_weekly else day
    load_date = end_date + timedelta(rng.choice([0, 0, 1, 5]))
    record = {
        "boxofficeType": rng.mostly("chart", [None, "", "차트"]),
        "showRange": rng.mostly(
            f"{start_date:%Y%m%d}~{end_date:%Y%m%d}",
            [*EDGE_CASE_DATES, f"{start_date:%Y%m%d}", f"{start_date:%Y%m%d} ~ x~"],
        ),
        "yearWeekTime": rng.mostly(
            f"{start_date:%G%V}", [None, "", "202553", "202600", "2026-5"]
        ),
        "rankOldAndNew": rng.mostly("OLD", [None, "NEW", "new", ""]),
        "movieCd": rng.code(),
        "movieNm": rng.mostly(rng.choice(TITLES), EDGE_CASE_TITLES, 0.3),
        "openDt": rng.mostly(
            "2026-01-28", [*EDGE_CASE_DATES, " 2026-01-28 ", "20260128"], 0.3
        ),
        "startRange": rng.mostly(f"{start_date}", [*EDGE_CASE_DATES, f" {start_date}"]),
        "endRange": rng.mostly(f"{end_date}", EDGE_CASE_DATES),
        "load_dt": rng.mostly(
            rng.choice([f"{load_date}", f"{load_date:%Y%m%d}"]), EDGE_CASE_DATES[1:]
        ),
    }
    for field, data_type in feed.entry.items():
        if data_type != TEXT:
            value = rng.mostly(
                rng.randrange(1, 4), [None, 0, -7, 60, 20_000, 2**31 - 1, -(2**31)], 0.2
            )
            record[field] = (
                Decimal(value) / 4 if value and data_type == PERCENT else value
            )
    return {field: record[field] for field in feed.record}


def _generate_raw_rows(rng: _RandomDataGenerator, records: list[dict]) -> list[dict]:
    rows = [
        {field.lower(): value for field, value in record.items()} for record in records
    ]
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_movie(rng: _RandomDataGenerator) -> dict:
    movie = {
        "movieCd": rng.code() or "",
        "movieNm": rng.mostly(rng.choice(TITLES), EDGE_CASE_TITLES),
        "movieNmEn": rng.mostly(None, TITLES, 0.3),
        "movieNmOg": rng.mostly("", ["한" * 86, "a" + "🎬" * 70]),
        "showTm": rng.mostly(
            "95", [None, "", " 95 ", "+95", "98.5", "\t95", "9" * 12], 0.3
        ),
        "prdtYear": rng.mostly("2025", [None, "n/a", "20251"]),
        "openDt": rng.mostly(f"{rng.day():%Y%m%d}", EDGE_CASE_DATES),
        "prdtStatNm": rng.mostly("released", [None, ""]),
        "typeNm": "feature",
    }
    for name, field in DETAIL_ARRAY_FIELDS.items():
        edge_cases = [
            None,
            {field: None},
            {field: ""},
            {field: f" {NAMES_BY_FIELD[name][0]} "},
        ]
        length = rng.mostly(rng.randrange(3), [14, 45], 0.04)
        items = [
            rng.mostly({field: rng.choice(NAMES_BY_FIELD[name])}, edge_cases)
            for _ in range(length)
        ]
        movie[name] = rng.mostly(items, [None])
    return movie


def _generate_stored_movies(rng: _RandomDataGenerator) -> list[dict]:
    charted_movies = [
        movie
        for movie in (_generate_movie(rng) for _ in range(40))
        if movie["movieCd"] < "0014"
    ]
    return charted_movies + [
        {**_generate_movie(rng), "movieCd": f"x{i}"} for i in range(30)
    ]


def _generate_movie_payload(rng: _RandomDataGenerator) -> dict:
    movie = _generate_movie(rng)
    movie["showTm"] = rng.mostly(movie["showTm"], [95, 98.5])
    for name, field in DETAIL_ARRAY_FIELDS.items():
        item = {field: "lone"}
        edge_cases = [
            item,
            "none",
            3,
            json.dumps([item]),
            [{field.upper(): "x"}, item],
            [7, item],
        ]
        movie[name] = rng.mostly(movie[name], edge_cases)
    return rng.without_some({**movie, "staffs": []}, 0.05)


def _generate_chart_response(
    rng: _RandomDataGenerator, feed: ChartFeed, response_id: int
) -> dict:
    records = [_record(rng, feed) for _ in range(rng.randrange(1, 4))]
    entries = []
    for record in records:
        entry = {field: record[field] for field in feed.entry}
        for field, data_type in feed.entry.items():
            if data_type != TEXT:
                entry[field] = rng.mostly(str(entry[field]), EDGE_CASE_NUMBERS)
        entry["movieNm"] = rng.mostly(
            entry["movieNm"], ["한" * 86, "한" * 85 + "a"], 0.02
        )
        entries.append(
            rng.without_some({**entry, **rng.mostly({}, [{"RANK": "1"}])}, 0.02)
        )
    items = rng.mostly(
        entries, [None, [], "[]", entries[0], [*entries, None], [5, *entries]], 0.15
    )
    result = {
        **{header: records[0][header] for header in feed.headers},
        feed.list_key: items,
    }
    result = rng.mostly(
        rng.without_some(result, 0.02), [None, [], json.dumps(result)], 0.05
    )
    request_id = rng.mostly(rng.randrange(90), [0], 1 / 3)
    return {
        **rng.answer(response_id, {"boxOfficeResult": result}),
        "request_id": request_id,
        "target_dt": rng.mostly(
            f"{FIRST_DAY + timedelta(request_id % 25):%Y%m%d}",
            EDGE_CASE_DATES[1:],
            0.05,
        ),
        "week_gb": rng.choice(["0", "0", "1", "2", "9"]),
    }


def _generate_detail_response(rng: _RandomDataGenerator, response_id: int) -> dict:
    movie_info = rng.mostly(_generate_movie_payload(rng), [{"movieNm": "same"}], 0.5)
    movie_info = rng.mostly(
        movie_info, [None, {}, [], "{}", {"other": 1}, {"movieNm": None}], 0.2
    )
    response = rng.answer(response_id, {"movieInfoResult": {"movieInfo": movie_info}})
    return {
        **response,
        "movie_cd": rng.mostly(rng.code() or "", [MOVIE_CODES[20]], 0.2),
    }


def _generate_daily_file(rng: _RandomDataGenerator, file_id: int) -> dict:
    key_index = rng.randrange(40)
    records = [list(_record(rng, DAILY).values()) for _ in range(rng.randrange(4))]
    inject_errors = key_index % 4 == 0
    if inject_errors:
        records = [
            [rng.mostly(value, EDGE_CASE_CSV_FIELDS) for value in record]
            for record in records
        ]
        records = [
            rng.mostly(record, [record[:5], [*record, ""]], 0.2) for record in records
        ]
    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
        [list(DAILY.record), *records]
    )
    body = rng.choice([BYTE_ORDER_MARK, "", BYTE_ORDER_MARK + "\n"]) + buffer.getvalue()
    return {
        "file_id": file_id,
        "object_key": f"daily/{key_index}.csv",
        "target_dt": rng.mostly(
            f"{FIRST_DAY + timedelta(key_index % 20):%Y%m%d}", ["20260230", "20260301"]
        ),
        "landed_at": rng.moment(),
        "file_text": rng.mostly(
            body,
            ["", body.removesuffix(line_ending), body + 'a,"open\n' * inject_errors],
            0.3,
        ),
    }


def _generate_detail_file(rng: _RandomDataGenerator, file_id: int) -> dict:
    payload = {
        rng.mostly(key, [key.upper(), key.lower()]): value
        for key, value in _generate_movie_payload(rng).items()
    }
    payload = rng.mostly(
        payload, [{"MOVIEnm": None, **payload}, {**payload, "movieCD": "z"}], 0.3
    )
    return {"url": f"details/{file_id}.json", "file_text": rng.spoiled(payload) or ""}


def _generate_manifest(rng: _RandomDataGenerator, manifest_id: int) -> dict:
    entries = [
        rng.without_some(
            {
                "url": f"details/{rng.randrange(70)}.json",
                "mandatory": rng.choice([True, False, None]),
            },
            0.1,
        )
        for _ in range(rng.randrange(4))
    ]
    payload = {
        "entries": rng.mostly(entries, [None, {}, [*entries, "x"], entries * 2], 0.2)
    }
    return {
        "manifest_id": manifest_id,
        "written_at": START_TIME,
        "file_text": rng.spoiled(payload) or "",
    }


def _generate_job_run(rng: _RandomDataGenerator, run_id: int) -> dict:
    execution_date = START_TIME + timedelta(
        days=rng.randrange(-35, 30), microseconds=rng.randrange(2)
    )
    return {
        "run_id": run_id,
        "job_name": rng.choice(
            ["daily_extract", "daily_load", "weekly_load", "detail_load", "Other"]
        ),
        "execution_date": execution_date,
        "data_interval_end": rng.mostly(execution_date + timedelta(1), [None], 0.3),
    }


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    daily_rows = _generate_raw_rows(rng, [_record(rng, DAILY) for _ in range(1_200)])
    later_days = [
        f"{FIRST_DAY + timedelta(NUM_DAYS + i % 3):%Y%m%d}" for i in range(90)
    ]
    missing_week_rows = [
        {**row, "showrange": day, "load_dt": day}
        for row, day in zip(daily_rows, later_days)
    ]
    return {
        "daily_boxoffice": daily_rows + missing_week_rows,
        "weekly_boxoffice": _generate_raw_rows(
            rng, [_record(rng, WEEKLY) for _ in range(200)]
        ),
        "movie_details": _generate_raw_rows(rng, _generate_stored_movies(rng)),
        "daily_responses": [
            _generate_chart_response(rng, DAILY, i) for i in range(300)
        ],
        "weekly_responses": [
            _generate_chart_response(rng, WEEKLY, i) for i in range(300)
        ],
        "detail_responses": [_generate_detail_response(rng, i) for i in range(200)],
        "daily_files": [_generate_daily_file(rng, i) for i in range(90)],
        "detail_files": [_generate_detail_file(rng, i) for i in range(60)],
        "load_manifests": [_generate_manifest(rng, i) for i in range(70)],
        "job_runs": [_generate_job_run(rng, i) for i in range(80)],
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_data_dir(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables to a directory. Omitted tables are written with no rows."""
    for table_name in SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)
