"""Tests for strict JSON parsing: numeric precision, duplicate keys, type mismatches and trailing text."""

import json
from decimal import Decimal

import pytest

from reelmart.feeds import charts, details, manifests
from reelmart.feeds.charts import DAILY
from tests.rows import answer, daily_response, entry, frame, create_df, values

# Synthetic suffixes to append after a complete JSON document.
TRAILING_FRAGMENTS = [
    '],"x":[1',
    ',{}],"x":[1',
    ",{}]}",
    ",{}",
    "]}",
    " x",
    "{}",
    '],"documents":[{}',
]


def _make_detail_response(response_id: int, members: str, suffix: str = "") -> dict:
    body = '{"movieInfoResult":{"movieInfo":{' + members + "}}}" + suffix
    return answer(response_id, body, movie_cd=str(response_id))


def _parse_latest_documents(spark, *responses: dict):
    validated_df = details.validate_detail_responses(
        frame(spark, "detail_responses", *responses)
    )
    return details.get_latest_documents(validated_df)


def _collect_manifest_outcomes(spark, *texts: str) -> list[str]:
    manifest_rows = (
        {"manifest_id": n, "file_text": text} for n, text in enumerate(texts)
    )
    files_df = frame(
        spark, "detail_files", {"url": "open", "file_text": '{"movieCd":"1"}],"x":[1'}
    )
    listings_df = manifests.validate_listings(
        frame(spark, "load_manifests", *manifest_rows), files_df
    )
    return [row[-1] for row in values(manifests.summarise_manifests(listings_df))]


def test_unquoted_numbers_keep_full_precision(spark):
    body = daily_response(
        1, "20251001", entry("1", salesAmt="A", salesShare="B", rank="C")
    )["body"]
    literals = {
        "A": "9007199254740993.0",
        "B": "1234567890123456.78",
        "C": f"12.{'0' * 19}1",
    }
    for placeholder, literal in literals.items():
        body = body.replace(f'"{placeholder}"', literal)
    validated_df = charts.validate_chart_responses(
        frame(spark, "daily_responses", answer(1, body)), DAILY
    )
    actual = values(
        charts.explode_chart_entries(validated_df, DAILY),
        "salesamt",
        "salesshare",
        "rank",
    )
    assert actual == [(9007199254740993, Decimal("1234567890123456.78"), None)]


@pytest.mark.parametrize(
    "others", ['"actors":[]', '"actors":"none"', '"x":1,"x":2,"actors":{}']
)
def test_values_keep_original_text_regardless_of_sibling_fields(spark, others):
    title = '=[1, 2.50, {"a": "=b"}] \\'
    members = (
        f'"showTm":120.0,{others},"movieNm":12345678.5,"movieNmEn": 1.50 ,"prdtYear":-1E+2,'
        f'"movieNmOg":{json.dumps(title)},"typeNm":true,"genres":[{{"genreNm":0.10}}]'
    )
    columns = [
        "showTm",
        "movieNm",
        "movieNmEn",
        "prdtYear",
        "movieNmOg",
        "typeNm",
        "genres.genreNm",
    ]
    expected = [("120.0", "12345678.5", "1.50", "-1E+2", title, "true", ["0.10"], [])]
    assert (
        values(
            _parse_latest_documents(spark, _make_detail_response(1, members)),
            *columns,
            "actors",
        )
        == expected
    )
    landed_df = create_df(spark, "text string", [(f"{{{members}}}",)])
    assert (
        values(details.parse_detail_documents(landed_df, "text"), *columns, "actors")
        == expected
    )


def test_duplicate_keys_preserve_arrays_and_strings_are_not_parsed_as_arrays(spark):
    text = (
        '{"movieCd":"2","staffs":[{"a":1,"a":2}],"genres":[{"genreNm":"SF"}],"MOVIECD":"3",'
        '"nations":"[{\\"nationNm\\":\\"x\\"}]"}'
    )
    parsed_df = details.parse_detail_documents(
        create_df(spark, "text string", [(text,)]), "text"
    )
    assert values(parsed_df, "movieCd", "genres.genreNm", "nations") == [
        ("2", ["SF"], [])
    ]


def test_duplicate_key_does_not_mask_missing_column(spark):
    unranked_entry = {key: value for key, value in entry("1").items() if key != "rank"}
    body = '{"x":1,"x":2,' + daily_response(1, "20251001", unranked_entry)["body"][1:]
    validated_df = charts.validate_chart_responses(
        frame(spark, "daily_responses", answer(1, body)), DAILY
    )
    assert values(validated_df, "reason") == ["missing_column"]


def test_rejects_trailing_text_and_malformed_json(spark):
    chart_body = daily_response(1, "20251001", entry("1"))["body"]
    responses_df = frame(
        spark,
        "daily_responses",
        *(answer(1, chart_body + suffix) for suffix in TRAILING_FRAGMENTS),
    )
    assert set(
        values(charts.validate_chart_responses(responses_df, DAILY), "reason")
    ) == {"not_json"}

    rows = [
        _make_detail_response(1, member, suffix)
        for suffix in TRAILING_FRAGMENTS
        for member in ('"a":1', '"actors":1')
    ]
    rows += [
        _make_detail_response(1, members)
        for members in ('"a":01', '"a":1.', "1:2", '"a":-', '"a":1 2')
    ]
    validated_df = details.validate_detail_responses(
        frame(spark, "detail_responses", *rows)
    )
    assert set(values(validated_df, "reason")) == {"not_json"}

    manifest_texts = ['{"entries":[]}' + suffix for suffix in TRAILING_FRAGMENTS]
    assert set(_collect_manifest_outcomes(spark, *manifest_texts)) == {"bad_manifest"}
    assert _collect_manifest_outcomes(spark, '{"entries":[{"url":"open"}]}') == [
        "bad_file"
    ]


def test_only_boolean_true_makes_file_mandatory(spark):
    flags = ["true", '"yes"', '"true"', "1", "false", "null"]
    texts = [f'{{"entries":[{{"mandatory":{flag},"url":"gone"}}]}}' for flag in flags]
    assert _collect_manifest_outcomes(spark, *texts) == [
        "missing_file",
        *["loaded"] * 5,
    ]


def test_parses_large_document(spark):
    actors_json = json.dumps([{"peopleNm": 'a "b"', "age": n} for n in range(40_000)])
    members = (
        f'"movieNm":{json.dumps(chr(34) * 200_000)},"genres":1,"actors":{actors_json}'
    )
    document = _parse_latest_documents(spark, _make_detail_response(1, members)).first()
    assert (len(document.movieNm), len(document.actors)) == (200_000, 10)
