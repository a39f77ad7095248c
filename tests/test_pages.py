"""Tests for response decoding. The bodies are synthetic, and many are deliberately malformed."""

import pytest
from pyspark.sql.functions import when

from blotter.operators.normalize import drop_noise
from blotter.plans.loading.open_schema import parse_open_schema_records
from blotter.plans.quality.profiling import profile_fields, profile_json_types
from blotter.schemas import REPLIES
from blotter.sources import pages
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    records,
    make_responses,
    make_df_from_tuples,
)

VALID_PAGES = [
    "[]",
    " [ ]\n",
    "[{}]",
    '[{"id": "a]b\\"}"}, {"id": {"x": [null]}}]',
    '[{"corrupt": "x"}]',
]
INVALID_PAGES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"[]"',
        "{}",
        "<html>",
        "[1]",
        "[null]",
        "[[]]",
        '["{}"]',
    ),
    *(
        "[{}",
        "[{}]]",
        "[{},]",
        "[{}] x",
        "[{}],[{}]",
        "[{'id': '1'}]",
        "[{id: 1}]",
        '[{"id": 01}]',
    ),
    *(
        '[{"id": NaN}]',
        '[{"id": "\\x"}]',
        '[{"other": "\\x"}]',
        '[{"id": "a\nb"}]',
        "[{} {}]",
    ),
    *('[""]', "[true]", '[{"id": "1",}]', '[{"id" "1"}]', "[{}] // note"),
    *(
        '[{"block": "\\x"}]',
        '[{"block": "a\tb"}]',
        '[{"id": 1.50}, 2]',
        '[{"id": "1"}, {"id": "',
    ),
    *(
        '[{"id":"1"}]],"x":[[]',
        '[{}]],"pages":[[{}],[{}]',
        "[{}],[{}]]}",
        '[{}]],"corrupt":[null',
    ),
]


def test_decode_accepts_only_well_formed_arrays_of_objects(spark):
    responses = make_df(spark, make_responses(*VALID_PAGES, *INVALID_PAGES), REPLIES)
    expected = [(None, None)] * len(VALID_PAGES) + [
        (pages.BAD_BODY, body) for body in INVALID_PAGES
    ]
    for decoded in (
        pages.decode_incidents(responses),
        pages.decode(responses, pages.MINIMAL_RECORD_SCHEMA),
        pages.decode(responses, pages.OPEN_RECORD_SCHEMA),
    ):
        assert_same_rows(decoded.select("reason", "body"), expected)


def test_non_200_response_is_rejected_regardless_of_body(spark):
    responses = [{"http_status": status, "body": "[{}]"} for status in (None, 204, 503)]
    decoded = pages.decode_incidents(make_df(spark, responses, REPLIES))
    assert pages.explode_typed_records(decoded).count() == 0
    assert_same_rows(
        pages.get_rejected_replies(decoded).select("http_status", "reason"),
        [(None, pages.BROKEN_TRANSFER), (204, pages.REFUSED), (503, pages.REFUSED)],
    )


def test_non_string_values_preserve_source_text(spark):
    values = ["7", "1.50", "1e3", "-0", "0", "1E999", "12345678901234567890.10", "true"]
    bodies = [
        f'[{{"ward" :\n {value}, "block": "\\"ward\\": 1.50"}}]' for value in values
    ]
    decoded = pages.decode_incidents(make_df(spark, make_responses(*bodies), REPLIES))
    expected = [(value, '"ward": 1.50') for value in values]
    assert_same_rows(
        pages.explode_typed_records(decoded).select("ward", "block"), expected
    )


def test_source_text_is_preserved_for_nested_values_and_escaped_or_padded_keys(spark):
    nested = ["[1.50, 1e3]", '{ "a" :[12345678901234567890.10, "]\\"\\u00e9"] }', "[]"]
    cases = {f'"ward": {value}': value for value in nested}
    cases |= {'"w\\u0061rd": 1.50': "1.50", f'"ward"{" " * 65}: 1.50': "1.50"}
    bodies = [f'[{{{member}, "arrest": true, "latitude": 1.50}}]' for member in cases]
    for decode in (pages.decode_incidents, pages.decode_with_unlisted):
        typed = pages.explode_typed_records(
            decode(make_df(spark, make_responses(*bodies), REPLIES))
        )
        expected = [(value, True, 1.5) for value in cases.values()]
        assert_same_rows(typed.select("ward", "arrest", "latitude"), expected)


def test_large_pages_preserve_values_when_quoted_in_batches(spark):
    values = [f"{n}.50" if n % 3 else str(n + 1) for n in range(12)]
    bodies = [f'[{{"ward": {value}, "block": "{"x" * 800_000}"}}]' for value in values]
    decoded = pages.decode_incidents(
        make_df(spark, make_responses(*bodies), REPLIES).coalesce(1)
    )
    exploded = pages.explode_records(decoded, "page_no")
    assert_same_rows(exploded.select("page_no", "ward"), enumerate(values))


@pytest.mark.parametrize("decode", [pages.decode_incidents, pages.decode_with_unlisted])
def test_values_that_only_appear_normalized_do_not_trigger_reparse(
    spark, monkeypatch, decode
):
    def stub_quote_values(page):
        return when(page.isNotNull(), '[{"ward": "parsed again"}]')

    monkeypatch.setattr(pages, "with_values_quoted", stub_quote_values)
    parsed_once = ["0", '"0"', '"-0"', '"25.0"', '"[none]"', '"{none}"', '"Infinity"']
    reparsed = ["-0", "-0 ", "25.00", "1E999", "[ ]", "{ }"]
    bodies = [
        f'[{{"latitude": 1.5, "ward": {value}, "longitude":-0.5}}]'
        for value in parsed_once + reparsed
    ]
    exploded = pages.explode_records(
        decode(make_df(spark, make_responses(*bodies), REPLIES)), "page_no"
    )
    expected = [value.strip('"') for value in parsed_once] + ["parsed again"] * len(
        reparsed
    )
    assert_same_rows(exploded.select("page_no", "ward"), enumerate(expected))


def test_key_with_coordinate_suffix_preserves_numeric_source_text(spark):
    bodies = ['[{"old_latitude": 1.50}]', '[{"old \\"latitude": 1.50}]']
    decoded = pages.decode_with_unlisted(
        make_df(spark, make_responses(*bodies), REPLIES)
    )
    values = pages.explode_records(decoded).selectExpr("unlisted.values[0]")
    assert_same_rows(values, [("1.50",)] * 2)


def test_open_schema_drops_many_computed_region_keys(spark):
    record = {f":@computed_region_{i}": "1" for i in range(10_001)} | {"ward": "2"}
    assert records(
        parse_open_schema_records(make_df(spark, make_responses([record]), REPLIES))
    ) == [{"WARD": "2"}]


def test_fields_match_by_exact_name_and_invalid_values_cast_to_null(spark):
    body = """[
        {"id": "1", "id": "2", "Ward": "3", "arrest": "TRUE", "domestic": false,
         "date": "2024-03-10T02:30:00.000", "latitude": 1.50, "location": {"longitude": "9"}},
        {"id": null, "arrest": 1, "date": 2024, "latitude": "n/a", "longitude": 1e999}
    ]"""
    typed = pages.explode_typed_records(
        pages.decode_incidents(make_df(spark, make_responses(body), REPLIES))
    )
    non_null_fields = [
        {k: v for k, v in row.items() if v is not None} for row in records(typed)
    ]
    first = {
        "id": "2",
        "arrest": True,
        "domestic": False,
        "date": at("2024-03-10 02:30"),
    }
    assert non_null_fields == [
        {"record_no": 1, **first, "latitude": 1.5},
        {"record_no": 2},
    ]


def test_drop_noise_is_case_insensitive(spark):
    schema = "Location int, `:@Computed_Region_x` int, location_description int"
    assert drop_noise(make_df_from_tuples(spark, schema)).columns == [
        "location_description"
    ]


def test_open_schema_keeps_unknown_fields_and_last_value_of_duplicate_keys(spark):
    first = '[{"ward": "1", "Ward": "2", "location": {}, "a.b": ""}, {"Ward": "3", "ward": null}]'
    second = '[{"tags": ["x"], "Date": "2024-01-02", "ward": "4", "ward": "5"}, {"date": "soon"}]'
    parsed = parse_open_schema_records(
        make_df(spark, make_responses(first, second), REPLIES)
    )
    assert parsed.columns == ["A.B", "DATE", "TAGS", "WARD"]
    expected = [("", None, None, "2"), (None, at("2024-01-02"), '["x"]', "5")]
    assert_same_rows(parsed, expected + [(None, None, None, None)] * 2)


def test_profiles_count_duplicate_keys_once_using_last_value_type(spark):
    body = '[{"a": 1, "\\u0061": "1", "b": {"c": 1}}, {"a": "true", "b": null}, {"a": [], "": -1}]'
    responses = make_df(spark, make_responses(body), REPLIES)
    assert_same_rows(
        profile_fields(responses).drop("is_computed"), [("a", 3), ("b", 2), ("", 1)]
    )
    assert_same_rows(
        profile_json_types(responses).select(
            "field", "json_type", "n_records", "is_usual"
        ),
        [
            ("a", "string", 2, True),
            ("a", "array", 1, False),
            ("b", "object", 1, True),
            ("b", "null", 1, False),
            ("", "number", 1, True),
        ],
    )
