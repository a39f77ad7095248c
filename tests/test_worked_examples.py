"""Test each job's edge cases on small datasets with manually calculated expected results.

All records and API responses are synthetic.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from blotter.plans.history import revisions, versions
from blotter.plans.loading import loader, merging
from blotter.plans.quality import linking, profiling, reconciling, records, rules
from blotter.plans.reports import breakdowns, case_mix, rankings, repeats, trends
from blotter.plans.spatial import areas, grid, nearby
from blotter.schemas import RECORD_FIELDS, TIME_FIELDS
from blotter.streaming import activity, cases, ingest, monitoring
from tests.support import assert_same_rows, at, write_dataset

parse_date = date.fromisoformat

# Maps each job to (input tables, expected rows, columns to compare or "*" for all).
EXAMPLES: dict[Callable, tuple[dict, list[tuple], str]] = {}


def example(
    job: Callable, expected: list[tuple], columns: str = "*", **tables: list[dict]
) -> None:
    EXAMPLES[job] = tables, expected, columns


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def raw(columns: str, *rows: tuple) -> list[dict]:
    """Build raw incident records with parsed timestamps and a default id of "1"."""
    return [
        {"id": "1"}
        | row
        | {name: at(row[name]) for name in TIME_FIELDS if row.get(name)}
        for row in table(columns, *rows)
    ]


def make_change_records(columns: str, *rows: tuple) -> list[dict]:
    """Build change feed records with sequential change IDs starting at 0."""
    numbered = enumerate(table(columns, *rows))
    return [
        {"change_id": n, "batch_date": parse_date("2025-07-01")} | row
        for n, row in numbered
    ]


def replies(*rows: tuple) -> list[dict]:
    numbered = enumerate(table("pull_id page_no http_status body", *rows))
    return [
        {"reply_id": n, "fetched_at": at("2025-07-01")} | row for n, row in numbered
    ]


JUL1, JUL2, JUL3, JUL4 = (f"2025-07-0{day}" for day in range(1, 5))

# History

example(
    versions.case_version_history,
    [
        ("A", 1, at(JUL1), at(JUL2), False, "1", None, "stored", None),
        ("A", 2, at(JUL2), None, True, "9", None, "by id as text", None),
    ],
    incident_raw=raw(
        "case_number updated_on primary_type", ("A", JUL1, "stored"), ("B", None, "")
    ),
    feed_changes=make_change_records(
        "case_number updated_on id primary_type",
        ("A", JUL1, "5", "sent"),
        ("A", JUL2, "9", "by id as text"),
        ("A", JUL2, "10", "x"),
        (None, JUL3, "1", "x"),
    ),
)

_UNCHANGED_FIELDS = set(RECORD_FIELDS) - {"case_number", "updated_on", "ward"}
example(
    revisions.field_change_counts,
    [("ward", 3, 3, 1, 1), *((name, 3, 0, 0, 0) for name in _UNCHANGED_FIELDS)],
    feed_changes=make_change_records(
        "case_number updated_on ward latitude",
        ("A", JUL1, None, "1.5"),
        ("A", JUL2, "2", "1.5"),
        ("A", JUL2, "1", "1.50"),
        ("A", JUL3, "2", "15e-1"),
        ("A", JUL4, None, "1.5"),
        ("B", JUL1, "7", None),
    ),
)

example(
    versions.reclassification_matrix,
    [("x", "x", 2, 1, 66.67), ("x", None, 1, 0, 33.33)],
    incident_raw=raw(
        "case_number updated_on primary_type arrest",
        *[
            (case, JUL1, "x", arrest)
            for case, arrest in zip("ABCD", (None, True, False, False))
        ],
    ),
    feed_changes=make_change_records(
        "case_number updated_on primary_type arrest",
        ("A", JUL2, "between", False),
        ("A", JUL3, "x", True),
        ("B", JUL2, "x", True),
        ("C", JUL2, None, False),
    ),
)

example(
    versions.monthly_totals_as_of,
    [
        (parse_date(JUL1), parse_date("2025-05-01"), 2, 0, None),
        (parse_date(JUL2), parse_date("2025-05-01"), 1, 0, -1),
        (parse_date(JUL2), parse_date("2025-06-01"), 1, 1, 1),
    ],
    incident_raw=raw(
        "case_number updated_on date",
        ("A", "2025-06-01", "2025-05-31"),
        ("B", JUL1, "2025-05-01"),
    ),
    feed_changes=make_change_records(
        "batch_date case_number updated_on date arrest",
        (parse_date(JUL1), "A", f"{JUL2}T00:00:00.000", "2025-06-01", True),
        (parse_date(JUL2), "B", f"{JUL2}T00:00:00.001", "2025-06-01", True),
    ),
)

# Reports

example(
    trends.type_year_over_year,
    [
        ("x", 2020, 3, None, None, None, None),
        ("x", 2022, 1, 2020, 3, -2, -66.67),
        (None, 2021, 1, None, None, None, None),
    ],
    incident_raw=raw(
        "primary_type year",
        *[("x", "2020")] * 3,
        ("x", " 2022"),
        (None, "2021"),
        ("x", None),
    ),
)

example(
    trends.arrest_rate_trend,
    [
        ("x", parse_date("2020-01-01"), 2, 1, 2, 1, 50.0),
        *(("x", date(2020, month, 1), 0, 0, 2, 1, 50.0) for month in range(2, 13)),
        ("x", parse_date("2021-01-01"), 0, 0, 0, 0, None),
        ("x", parse_date("2021-02-01"), 1, 0, 1, 0, 0.0),
    ],
    incident_raw=raw(
        "primary_type date arrest",
        ("x", "2020-01-01", True),
        ("x", "2020-01-31 23:59:59", None),
        ("x", "2021-02-01", False),
    ),
)

example(
    trends.year_to_date,
    [
        ("1", None, parse_date("2024-02-29"), 1, 2, -50.0),
        ("2", None, parse_date("2024-02-29"), 1, 0, None),
    ],
    incident_raw=raw(
        "district date",
        ("1", "2022-12-31 23:59:59"),
        ("1", "2023-01-01"),
        ("1", "2023-02-28 23:59:59"),
        ("1", "2023-03-01"),
        ("1", "2024-02-29"),
        ("2", "2024-01-01"),
    ),
)

# Two incidents every other week give a mean and standard deviation of 1, so a count of 4 is
# exactly at the threshold and is not a spike.
_BASELINE_WEEKS = [
    str(parse_date("2023-01-02") + timedelta(weeks=n)) for n in range(0, 52, 2)
] * 2
example(
    trends.weekly_spikes,
    [("above", parse_date("2024-01-01"), 5, 1.0, 1.0)],
    incident_raw=raw(
        "district date",
        *[("at", day) for day in _BASELINE_WEEKS + ["2024-01-01"] * 4],
        *[("above", day) for day in _BASELINE_WEEKS + ["2024-01-07 23:59:59"] * 5],
        *[("too new", day) for day in ["2023-01-09"] + ["2024-01-01"] * 9],
    ),
)

example(
    repeats.repeat_block_intervals,
    [
        *[("1", "b", at("2024-03-01"), None, 0)] * 2,
        ("1", "b", at("2024-03-31"), at("2024-03-01"), 2),
        ("1", "b", at("2024-03-31 00:00:00.000001"), at("2024-03-31"), 1),
    ],
    incident_raw=raw(
        "block date",
        *[("b", "2024-03-01")] * 2,
        ("b", "2024-03-31"),
        ("b", "2024-03-31 00:00:00.000001"),
        (None, "2024-03-31"),
    ),
)

example(
    rankings.area_rates,
    [
        ("1", 2020, None, 1, 0.13, 1),
        ("2", 2020, None, 1, 0.13, 1),
        ("3", 2020, None, 0, 0.0, 3),
        ("4", 2020, None, 1, None, None),
    ],
    incident_raw=raw(
        "community_area year", *[(area, "2020") for area in ("1", "2", "03", "4")]
    ),
    community_areas=table(
        "community_area residents", ("1", 8000), ("2", 7900), ("3", 5), ("4", 0)
    ),
)

_NINE_LETTERS = list("abcdefghi")
example(
    rankings.district_rank_movement,
    [
        *((name, 2020, 2, 1, None, None, "entered") for name in _NINE_LETTERS),
        *((name, 2020, 1, 10, None, None, "entered") for name in ("j", None)),
        *((name, 2021, 2, 1, 1, 0, "stayed") for name in _NINE_LETTERS),
        (None, 2021, 2, 1, 10, 9, "stayed"),
        ("j", 2021, 1, 11, 10, -1, "left"),
        ("k", 2021, 1, 11, None, None, "outside"),
        ("a", 2023, 1, 1, None, None, "entered"),
    ],
    incident_raw=raw(
        "district year",
        *[(name, "2020") for name in _NINE_LETTERS * 2 + ["j", None]],
        *[(name, "2021") for name in _NINE_LETTERS * 2 + [None, None, "j", "k"]],
        ("a", "2023"),
    ),
)

example(
    rankings.hotspot_streaks,
    [
        ("1", None, 2020, 2021, 2, 1, 2),
        ("1", None, 2023, 2023, 1, 1, 1),
        ("2", None, 2020, 2020, 1, 1, 2),
    ],
    incident_raw=raw(
        "community_area year",
        *[("1", year) for year in ("2020", "2021", "2023", None)],
        *[("2", "2020")] * 2,
    ),
)

example(
    rankings.top_blocks,
    [
        *(("d", 2020, block, 3, 1, 84.38) for block in _NINE_LETTERS),
        *(("d", 2020, block, 2, 10, 96.88) for block in ("j", "")),
    ],
    incident_raw=raw(
        "district year block",
        *[
            ("d", "2020", block)
            for block in _NINE_LETTERS * 3 + ["j", ""] * 2 + ["k", None]
        ],
    ),
)

example(
    breakdowns.weekday_hour_profile,
    [(None, 0, 2, 2, 1, 66.67), (None, 6, 23, 1, 0, 33.33)],
    incident_raw=raw(
        "date arrest",
        ("2024-03-10 02:30", True),
        ("2024-03-17 02:00", None),
        ("2024-03-09 23:59:59", False),
        (None, True),
    ),
)

example(
    breakdowns.geography_rollup,
    [
        ("beat", "d", "s", "1", 1, 1, 0),
        ("beat", "d", "s", "2", 1, 0, 1),
        ("sector", "d", "s", None, 2, 1, 1),
        ("district", "d", None, None, 2, 1, 1),
        *(
            (level, None, None, None, 2, 1, 0)
            for level in ("beat", "sector", "district")
        ),
        ("city", None, None, None, 4, 2, 1),
    ],
    incident_raw=raw(
        "beat arrest domestic",
        ("1", True, None),
        ("2", None, True),
        ("01", True, False),
        (None, False, False),
    ),
    police_beats=table(
        "beat sector district", ("1", "s", "d"), ("2", "s", "d"), ("3", "t", "e")
    ),
)

example(
    breakdowns.dashboard_cube,
    [
        *(
            (n, y, None, "d", 2, 1, 1, 50.0)
            for n, y in [(0, 9), (2, 9), (4, None), (6, None)]
        ),
        *(
            (n, y, None, None, 1, 0, 1, 0.0)
            for n, y in [(0, 9), (2, 9), (4, None), (6, None)]
        ),
        *(
            (n, y, None, None, 3, 1, 1, 33.33)
            for n, y in [(1, 9), (3, 9), (5, None), (7, None)]
        ),
    ],
    incident_raw=raw(
        "year district case_number arrest",
        ("9", "d", "A", True),
        ("9", "d", None, None),
        ("9", None, "A", False),
    ),
)

example(
    breakdowns.area_type_concentration,
    [
        ("1", "x", 1, 0.5, 0.75, 2 / 3),
        ("1", "y", 1, 0.5, 0.25, 2.0),
        ("2", "x", 2, 1, 0.75, 4 / 3),
    ],
    incident_raw=raw(
        "community_area primary_type", *"1x 1y 2x 2x".split(), ("2", None)
    ),
)

example(
    case_mix.adjusted_arrest_rates,
    [
        ("1", 2020, 2, 2, 1.0, 2.0, 1.4142, 100.0),
        ("2", 2020, 3, 1, 2.0, 0.5, -1.4142, 33.33),
    ],
    incident_raw=raw(
        "year district primary_type arrest",
        *[("2020", "1", "x", True), ("2020", "2", "x", False)] * 2,
        ("2020", "2", "y", True),
    ),
)

# Spatial

example(
    grid.grid_density,
    [(0, 0, 3, 1, 4, "B"), (-1, -1, 1, 0, 4, None), (2, 0, 1, 0, 1, "c")],
    incident_raw=raw(
        "latitude longitude primary_type arrest",
        (0.0, 0.001, "a", True),
        (0.0019, 0.0, "B", None),
        (0.001, 0.001, None, False),
        (-0.0001, -0.002, None, False),
        (0.004, 0.001, "c", False),
        (0.0, 0.0, "a", True),
    ),
)

# 24 incidents in 12 cells, so a count of 3 is exactly 1.5 times the mean.
_CELLS = [(0, 5), (1, 4), (2, 5), (2, 7), (9, 9)] * 3 + [(2, 6), (8, 8)] * 2
example(
    grid.hotspot_zones,
    [
        *((*cell, 3, 0, 5, 3, 9) for cell in [(0, 5), (1, 4), (2, 5)]),
        *((*cell, 3, *cell, 1, 3) for cell in [(2, 7), (9, 9)]),
    ],
    incident_raw=raw(
        "latitude longitude",
        *[
            ((y + 0.5) / 500, (x + 0.5) / 500)
            for y, x in _CELLS + [(20, n) for n in range(5)]
        ],
    ),
)


def ring(*vertices: tuple) -> list[dict]:
    return table("latitude longitude", *vertices)


example(
    areas.area_from_coordinates,
    [
        ("1", 1.0, 1.0, "9", "9", "agrees"),
        ("1", 3.0, 1.0, None, "9", "filled"),
        ("1", 1.0, 3.5, "9", "10", "differs"),
        ("1", 3.0, 2.5, "9", None, "outside"),
    ],
    incident_raw=raw(
        "latitude longitude community_area",
        *[
            (1.0, 1.0, "9"),
            (3.0, 1.0, None),
            (1.0, 3.5, "9"),
            (3.0, 2.5, "9"),
            (1.0, None, "9"),
        ],
    ),
    community_areas=table(
        "community_area boundary",
        ("9", ring((0, 0), (0, 4), (2, 4), (2, 2), (4, 2), (4, 0))),
        ("10", ring((0, 3), (0, 5), (2, 5), (2, 3))),
        ("1", ring((0, 0), (9, 9))),
    ),
)

# 0.00179 degrees of latitude is 199 metres; 0.00181 degrees is 201 metres.
example(
    nearby.incident_series,
    [("x", "10", 3, 0, parse_date("2024-01-01"), parse_date("2024-01-15"))],
    incident_raw=raw(
        "id primary_type date latitude longitude",
        ("9", "x", "2024-01-01", 1.0, 1.0),
        ("10", "x", "2024-01-08 23:59", 1.00179, 1.0),
        ("11", "x", "2024-01-15", 1.00358, 1.0),
        ("too late", "x", "2024-01-23", 1.00358, 1.0),
        ("too far", "x", "2024-01-15", 1.00539, 1.0),
        ("other type", "X", "2024-01-01", 1.0, 1.0),
    ),
)

# Loading and data quality

example(
    linking.record_link_groups,
    [
        ("9", "10", 3, 2),
        ("10", "10", 3, 2),
        ("7", "10", 3, 2),
        ("5", "5", 1, 0),
        ("6", "6", 1, 1),
    ],
    incident_raw=raw(
        "id case_number", ("9", "A"), ("10", "A"), ("5", None), (None, "C")
    ),
    feed_changes=make_change_records(
        "id case_number", ("9", "B"), ("7", "B"), ("6", None), ("6", "a")
    ),
)

_ROWS_WITH_DUPLICATES = raw(
    "case_number updated_on", ("A", JUL1), ("A", JUL1), ("A", JUL3), ("B", None)
)
example(
    merging.upsert_outcomes,
    [
        (0, "A", "ignored", 3, 0),
        (1, "A", "superseded", 3, 0),
        (2, "A", "update", 3, 2),
        (3, "B", "ignored", 1, 0),
        (4, "C", "insert", 0, 0),
        (5, None, "insert_null_key", 0, 0),
    ],
    incident_raw=_ROWS_WITH_DUPLICATES,
    feed_changes=make_change_records(
        "case_number updated_on",
        *[
            ("A", JUL1),
            ("A", JUL3),
            ("A", JUL3),
            ("B", JUL4),
            ("C", None),
            (None, JUL4),
        ],
    ),
)

example(
    reconciling.cursor_missed_records,
    [
        (1, "A", at(JUL2), at(JUL1), "stale_in_table"),
        (3, "C", None, None, "never_loaded"),
    ],
    incident_raw=_ROWS_WITH_DUPLICATES,
    feed_changes=make_change_records(
        "case_number updated_on",
        *[
            ("A", JUL1),
            ("A", JUL2),
            ("B", JUL2),
            ("C", "soon"),
            ("D", JUL3),
            (None, JUL1),
        ],
    ),
)

example(
    rules.rule_table_checks,
    [
        (1, 2, "warn"),
        (2, 1, "error"),
        (3, 1, "error"),
        (4, 0, "pass"),
        (5, None, "invalid"),
    ],
    "rule_id failures status",
    incident_raw=raw("ward", *zip(["1", "1", "1", "2", None, None])),
    check_rules=table(
        "rule_id table_name column_name rule_kind accepted severity",
        (1, "incident_raw", "ward", "not_null", None, "warn"),
        (2, "incident_raw", "ward", "unique", None, "WARN"),
        (3, "incident_raw", "ward", "accepted_values", ["2", None], None),
        (4, "feed_changes", "ward", "not_null", None, None),
        (5, "incident_raw", "Ward", "not_null", None, None),
    ),
)

example(
    records.duplicate_keys,
    [
        ("id", "1", 4, 3, at(JUL1), at(JUL3)),
        ("case_number", "A", 3, 2, at(JUL1), at(JUL3)),
    ],
    incident_raw=_ROWS_WITH_DUPLICATES
    + raw("id case_number", (None, None), (None, None), ("2", "a")),
)

example(
    records.unlisted_codes,
    [
        ("district", "7", 2, parse_date(JUL1), parse_date(JUL3)),
        ("iucr", "x", 1, None, None),
    ],
    incident_raw=raw(
        "id district iucr date",
        *[
            (None, "7", None, JUL1),
            ("1", "7", None, f"{JUL3} 23:59"),
            ("1", "007", "x", None),
        ],
    ),
    police_beats=table("beat sector district", ("1", "s", "007")),
)

example(
    records.cross_field_checks,
    [
        *(
            ("1", None, rule)
            for rule in ("year_vs_date", "updated_before_date", "type_vs_code")
        ),
        *(("3", None, rule) for rule in ("description_vs_code", "district_vs_beat")),
        (None, None, "half_coordinates"),
    ],
    incident_raw=[
        *raw(
            "id year date updated_on iucr primary_type",
            ("1", " 2025", JUL2, JUL1, "c", "Theft"),
            ("2", "2025", JUL2, JUL2, "unlisted", "Theft"),
        ),
        *raw("id iucr description beat district", ("3", "c", "other", "1", "7")),
        *raw("id latitude", (None, 1.0)),
    ],
    offense_codes=table("iucr primary_type description", ("c", "THEFT", "small")),
    police_beats=table("beat sector district", ("1", "s", "007")),
)

_EMPTY_FIELDS = set(RECORD_FIELDS) - {"id", "block", "arrest"}
example(
    profiling.column_profile,
    [
        ("id", 3, 0, 1, 1, "1", 3),
        ("block", 3, 1, 2, 2, "", 1),
        ("arrest", 3, 1, 1, None, None, None),
        *((name, 3, 3, 0, None, None, None) for name in _EMPTY_FIELDS),
    ],
    incident_raw=raw("block arrest", ("🧬é", True), ("", True), (None, None)),
)

_PAGE = (200, "[{}, {}]")
_END = (200, "[]")
_BROKEN = (None, None)
example(
    reconciling.pull_audit,
    [
        (0, "complete", 1, 2, 4),
        (1, "exhausted", 0, 0, 5),
        (2, "missing", 1, 2, 0),
        (3, "refused", 0, 0, 1),
        (4, "bad_body", 0, 0, 0),
    ],
    feed_pages=replies(
        *[(0, 0, *response) for response in [_BROKEN] * 4 + [_PAGE]],
        *[(0, 1, *_END), (0, 2, *_PAGE)],
        *[(1, 0, *response) for response in [_BROKEN] * 5 + [_END]],
        *[(2, 0, *_PAGE), (2, 2, *_END)],
        *[(3, 0, *_BROKEN), (3, 0, 503, "[]"), (3, 0, *_END)],
        (4, 0, 200, "[1]"),
    ),
)

_JUL1_NANOS = 1_751_328_000 * 10**9
example(
    reconciling.reconcile_raw_copies,
    [
        ("A", 1, 1, "same", ""),
        ("B", 2, 1, "different", ""),
        (None, 1, 1, "different", "date,ward"),
        ("", 1, 0, "only_raw", None),
        ("C", 0, 1, "only_archive", None),
    ],
    incident_raw=raw(
        "case_number date ward latitude",
        *[(case, JUL1, "1", float("nan")) for case in ("A", "B", "B", None, "")],
    ),
    incident_archive=table(
        "id case_number date ward latitude",
        *[("1", case, _JUL1_NANOS + 999, "1", float("nan")) for case in "ABC"],
        ("1", None, _JUL1_NANOS - 1, None, float("nan")),
    ),
)

example(
    loader.load_epoch_nanos,
    [
        ("A", 7, " yes", _JUL1_NANOS + 1),
        ("B", -(10**9), "False", _JUL1_NANOS),
        ("C", None, "True", _JUL1_NANOS),
    ],
    "case_number date arrest updated_on",
    incident_archive=table(
        "case_number date arrest updated_on",
        *[("A", 7, " yes", _JUL1_NANOS + 1), ("B", 7, "TRUE", _JUL1_NANOS - 1)],
    ),
    feed_pages=replies(
        *[
            (0, 0, 200, f'[{{"updated_on": "{JUL1}", {fields}}}]')
            for fields in (
                '"case_number": "A"',
                '"case_number": "B", "date": "1969-12-31T23:59:59", "arrest": false',
                '"case_number": "C", "date": "2263-01-01", "arrest": "TRUE"',
                '"case_number": "D", "updated_on": "2263-01-01"',
            )
        ]
    ),
)

example(
    loader.load_unlisted_fields,
    [
        ("A", "X", "[1.50, 1e3]"),
        ("A", "REPLY_ID", "-0"),
        ("B", None, None),
        ("C", "A.B", ""),
        ("C", "UNLISTED", "true"),
    ],
    "case_number column_name column_value",
    incident_raw=raw("case_number updated_on", ("A", JUL1), ("B", JUL2)),
    feed_pages=replies(
        *[
            (0, 0, 200, f'[{{"updated_on": "{JUL2}", {fields}}}]')
            for fields in (
                '"case_number": "A", "X": 1, "x": [1.50, 1e3], "reply_id": -0, "Ward": "1"',
                '"case_number": "B", "ignored": "1"',
                '"case_number": "C", "a.b": "", "unlisted": true, "x": null, "Location": {}',
            )
        ]
    ),
)

# Streaming

example(
    ingest.stream_landed_pages,
    [(0, 0, 1, "1"), (0, 0, 2, "1"), (0, 0, 1, "1.50"), (0, 1, 1, "1.50")],
    "pull_id page_no record_no id",
    feed_pages=replies(
        *[(0, 0, 200, '[{"id": 1}, {"id": 1}]')] * 2,
        *[(0, page_no, 200, '[{"id": 1.50}]') for page_no in (0, 1)],
        (0, 2, 500, '[{"id": 3}]'),
    ),
)

example(
    cases.stream_latest_cases,
    [(1, "9", "A", None, 4), (4, None, "B", "5", 1)],
    "change_id id case_number ward n_records",
    feed_changes=make_change_records(
        "case_number updated_on id ward",
        *[("A", JUL2, "9", "1"), ("A", JUL2, "9", None), ("A", JUL2, "10", "3")],
        *[("A", JUL1, "99", "4"), ("B", "soon", None, "5"), (None, JUL4, "1", "6")],
    ),
)

example(
    ingest.stream_drop_replays,
    [("A", at(JUL1)), ("A ", at(JUL1)), (None, None)],
    "case_number updated_on",
    feed_changes=make_change_records(
        "case_number updated_on",
        *[
            ("A", JUL1),
            ("A", f"{JUL1}T00:00:00.000"),
            ("A ", JUL1),
            (None, None),
            (None, "soon"),
        ],
    ),
)

example(
    cases.stream_type_mart,
    [(2021, None, 2, 1, 50.0)],
    feed_changes=make_change_records(
        "case_number updated_on id year arrest",
        *[("A", JUL2, "1", " 2021", True), ("A", JUL1, "1", "2020", False)],
        *[("B", None, "2", "2021", None), ("C", JUL1, "3", "2019", True)],
        ("C", JUL2, None, "n/a", True),
    ),
)

example(
    activity.stream_district_windows,
    [
        (
            "d",
            parse_date("2025-06-25") + timedelta(n),
            parse_date(JUL2) + timedelta(n),
            n_cases,
        )
        for n, n_cases in enumerate([1, 1, 1, 1, 1, 1, 2, 2, 1, 1, 1, 1, 1])
    ],
    feed_changes=make_change_records(
        "district case_number date",
        *[
            ("d", "A", JUL1),
            ("d", "A", JUL2),
            ("d", "B", "2025-07-07T23:59:59"),
            ("d", None, JUL1),
        ],
    ),
)

example(
    activity.stream_block_episodes,
    [("exactly", at(JUL1), at(JUL3), 2)],
    feed_changes=make_change_records(
        "block case_number date",
        *[("exactly", "A", JUL1), ("exactly", "B", JUL3)],
        *[("just over", "A", JUL1), ("just over", "B", f"{JUL3}T00:00:00.001")],
        *[("one case", "A", JUL1), ("one case", "A", JUL2)],
    ),
)

example(
    cases.stream_arrest_updates,
    [("A", at(JUL2), at(JUL3), 3)],
    incident_raw=raw(
        "case_number updated_on date arrest",
        *[("A", JUL1, "2025-06-30 23:59", None), ("A", JUL2, JUL2, False)],
        *[("B", JUL1, None, True), ("C", None, None, False)],
    ),
    feed_changes=make_change_records(
        "case_number updated_on arrest",
        *[("A", JUL2, True), ("A", JUL3, True), ("A", JUL4, False)],
        *[(case, JUL4, True) for case in "ABCD"],
    ),
)

example(
    monitoring.stream_feed_checks,
    [
        (parse_date(JUL1), 1, 0, 0, 0, 0, at(JUL1), "pass"),
        (parse_date(JUL2), 4, 1, 1, 2, 1, at(JUL3), "error"),
    ],
    feed_changes=make_change_records(
        "batch_date id case_number updated_on",
        (parse_date(JUL1), "1", "A", JUL1),
        *[(parse_date(JUL2), "1", "A", version) for version in (JUL3, JUL2, "soon")],
        (parse_date(JUL2), None, None, None),
    ),
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> dict[Callable, Future]:
    """Run the selected examples concurrently, since they are small, and return a future per job."""

    def assert_job_output(job: Callable, data_dir) -> None:
        tables, expected, columns = EXAMPLES[job]
        result_df = job(spark, write_dataset(data_dir, **tables))
        assert_same_rows(result_df.select(*columns.split()), expected)

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    jobs = [item.callspec.params["job"] for item in module_tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            job: pool.submit(assert_job_output, job, tmp_path_factory.mktemp("data"))
            for job in jobs
        }


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(outcomes, job):
    outcomes[job].result()
