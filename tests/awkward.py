"""A small test dataset with a high density of edge cases.

All data is synthetic, including the deliberately malformed text and JSON. Low-cardinality values
produce many ties, duplicates and chains of related records. The data is also skewed: a third of
the rows share one case number, one block and one location.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from blotter.schemas import RECORD_FIELDS

# Case, whitespace and Unicode normalization variants, plus two values that UTF-16 would misorder.
_CRIME_TYPES = ["THEFT"] * 5 + [
    "theft",
    " THEFT",
    "",
    "CAF\u00c9",
    "CAFE\u0301",
    "\uff21",
    "\U0001f697",
]
_EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 2, 28, 12),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29, 23, 59, 59),
]
_EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (0.0, 0.001),
    (-0.0, 0.001),
    (-0.0005, -0.0005),
    (90.0, 10.0),
    (90.0, -170.0),
    (89.9995, 100.0),
    (10.0, 180.0),
    (10.0, -179.9995),
    (91.0, 0.0),
    (math.nan, 1.0),
    (1.0, math.inf),
]
_BAD_TIMES = [
    "",
    "soon",
    "2023-02-29",
    "03/01/2024 10:00",
    "2024-03-10T02:30:00Z",
    "2024-03-10T24:00:00",
]
_BAD_NUMBERS = ["", "n/a", "NaN", "Infinity", "1e999", "38,7", "1d", "0x10", "٣"]
_BAD_BODIES = [
    None,
    "",
    "null",
    "{}",
    "[1]",
    "[null]",
    '["{}"]',
    '[{"id":"1"}',
    "[{}] []",
    "<html>",
]

# Falls in a DST transition hour and has fractional seconds that the cursor truncates.
_LAST_UPDATE = datetime(2024, 3, 10, 2, 30, 0, 750000)


class _RecordFactory(random.Random):
    def time(self) -> datetime:
        draw = self.random()
        if draw < 0.05:
            return self.choice(_EDGE_CASE_TIMESTAMPS)
        if draw < 0.35:
            return datetime(2019, 1, 1) + timedelta(hours=self.randrange(5 * 365 * 24))
        days = self.choice([2, 3]) * self.randrange(16)
        return datetime(2023, 2, 20, 2, 30) + timedelta(days=days)

    def version(self) -> datetime:
        return _LAST_UPDATE.replace(microsecond=0) - timedelta(
            hours=self.randrange(8) * 13.25
        )

    def place(self) -> tuple[float, float]:
        draw = self.random()
        if draw < 0.1:
            return self.choice(_EDGE_CASE_COORDINATES)
        jitter = 0.001 if draw < 0.45 else 0.01
        return 38.7 + self.uniform(-jitter, jitter), -101.3 + self.uniform(
            -jitter, jitter
        )

    def record(self, n_cases: int) -> dict:
        event_time, (latitude, longitude) = self.time(), self.place()
        values = {
            "id": self.choice(["", "7"] + [str(self.randrange(2 * n_cases))] * 18),
            "case_number": self.choice(
                ["PENDING"] + [f"C{self.randrange(n_cases)}"] * 2
            ),
            "date": event_time,
            "block": self.choice(
                ["000XX MAIN ST"] * 4 + [""] + [f"{self.randrange(30)}XX ELM"] * 7
            ),
            "iucr": self.choice(["0110", "110", "0820", "9999"]),
            "primary_type": self.choice(_CRIME_TYPES),
            "description": self.choice(
                ["SIMPLE", "simple", 'a "note", \\ "id": 1.50\n\U0001f642']
            ),
            "location_description": self.choice(["STREET", "STREET ", "", "HOME"]),
            "arrest": self.random() < 0.3,
            "domestic": self.random() < 0.2,
            "beat": self.choice(["0111", "0112", "0121", "0711", "111"]),
            "district": self.choice(
                ["007"] * 6 + ["7"] + [f"{n:03}" for n in range(1, 15)]
            ),
            "ward": str(self.randrange(4)),
            "community_area": str(self.randrange(9)),
            "fbi_code": self.choice(["06", "08B"]),
            "year": self.choice([str(event_time.year)] * 8 + [" 2023 ", "2015"]),
            "updated_on": self.version(),
            "latitude": latitude,
            "longitude": longitude,
        }
        return {
            name: None if self.random() < 0.06 else value
            for name, value in values.items()
        }

    def archived(self) -> dict:
        record = self.record(400)
        for name in ("date", "updated_on"):
            if record[name]:
                micros = (record[name] - datetime(1970, 1, 1)) // timedelta(
                    microseconds=1
                )
                record[name] = 1000 * micros + self.choice([0, -1, 999])
        flags = ["True", "TRUE", "false", " True", "true\n", "yes", "", None]
        for name in ("arrest", "domestic"):
            record[name] = self.choice(flags)
        return record

    def sent(self) -> dict:
        record = self.record(400)
        if record["updated_on"]:
            record["updated_on"] += timedelta(hours=self.randrange(8) * 13.25)
        for name in ("date", "updated_on"):
            if ts := record[name]:
                variants = [
                    ts.isoformat(timespec="microseconds"),
                    f" {ts} ",
                    str(ts.date()),
                ]
                record[name] = self.choice(variants * 3 + [self.choice(_BAD_TIMES)])
        for name in ("latitude", "longitude"):
            if (coordinate := record[name]) is not None:
                variants = [repr(coordinate), f" {coordinate:+e} "]
                record[name] = self.choice(variants * 4 + [self.choice(_BAD_NUMBERS)])
        return record

    def page_object(self) -> dict:
        fields = {
            k: v for k, v in self.sent().items() if v is not None or self.random() < 0.3
        }
        extras = {
            "id": self.randrange(600),
            "year": 2023,
            "ward": True,
            "arrest": self.choice(["TRUE", "False", "yes", 1]),
            "latitude": 38.75,
            "location": {"latitude": "1", "id": "nested"},
            "Location": None,
            ":@computed_region_ab12": "4",
            ":@Computed_Region_cd34": 5,
            "Ward": self.choice(["9", None]),
            "tags": ["a", {"b": []}],
            'odd "key".é': "",
        }
        return fields | {
            key: value for key, value in extras.items() if self.random() < 0.1
        }

    def reply(self, is_last_page: bool) -> dict:
        draw = self.random()
        if draw < 0.03:
            return {"http_status": self.choice([204, 429, 500]), "body": '[{"id":"1"}]'}
        if draw < 0.1:
            return {"http_status": 200, "body": self.choice(_BAD_BODIES)}
        page = (
            []
            if is_last_page
            else [self.page_object() for _ in range(self.randint(1, 4))]
        )
        body = json.dumps(
            page, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return {"http_status": 200, "body": body}

    def pull(self, pull_id: int, n_pages: int) -> list[dict]:
        rows = []
        for page_no in range(
            self.choice([0, 0, 0, -1]), n_pages + self.choice([1, 1, 2])
        ):
            failures = [{"fault": "connection", "body": "[]"}] * self.choice(
                [0] * 20 + [1, 2, 4, 5]
            )
            responses = [self.reply(page_no == n_pages)] * self.choice(
                [0] + [1] * 20 + [2] * 4
            )
            responses += [self.reply(False)] * (self.random() < 0.1)
            rows += [
                {"pull_id": pull_id, "page_no": page_no, **r}
                for r in failures + responses
            ]
        return rows

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 12
        return self.sample(with_duplicates, len(with_duplicates))


def _make_ring(*vertices: tuple) -> list[dict]:
    return [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in vertices
    ]


def _make_areas() -> list[dict]:
    boundaries = [
        _make_ring(
            (38.69, -101.31),
            (38.71, -101.31),
            (38.7, -101.3),
            (38.71, -101.29),
            (38.69, -101.29),
        ),
        _make_ring(
            (38.695, -101.305),
            (38.705, -101.295),
            (38.695, -101.295),
            (38.705, -101.305),
        ),
        _make_ring((38.7, -101.32), (38.72, -101.32), (38.72, -101.3), (38.7, -101.3)),
        _make_ring((-1.0, -1.0), (1.0, -1.0), (0.0, 1.0)),
        _make_ring((0.0, -170.0), (80.0, -170.0)),
        _make_ring((0.0, -170.0), (80.0, -170.0), (80.0, None), (0.0, 0.0)),
        _make_ring((0.0, -170.0), (80.0, -170.0), (math.inf, 0.0), (math.nan, 0.0)),
        [*_make_ring((0.0, -170.0), (80.0, -170.0), (80.0, 0.0)), None],
        None,
    ]
    residents = [1600, 1600, 3, 0, None, -5, 80_000, 7, 2**62]
    codes = ["2", "10", "1", "3", "4", "5", "6", "0", "7"]
    return [
        {
            "community_area": code,
            "area_name": f"Area {code}",
            "residents": n,
            "boundary": boundary,
        }
        for code, n, boundary in zip(codes, residents, boundaries)
    ]


def _make_rules(factory: _RecordFactory) -> list[dict]:
    columns = [
        *RECORD_FIELDS,
        "location",
        "batch_date",
        "location.latitude",
        "ID",
        "nothing",
    ]
    accepted_values = [None, [], [None], ["true", None, "THEFT"], ["True", "1", "2"]]
    return [
        {
            "rule_id": rule_id,
            "table_name": factory.choice(
                ["incident_raw", "feed_changes"] * 4 + ["police_beats"]
            ),
            "column_name": factory.choice(columns),
            "rule_kind": factory.choice(
                ["not_null", "unique", "accepted_values"] * 3 + ["UNIQUE"]
            ),
            "accepted": factory.choice(accepted_values),
            "severity": factory.choice(["warn", "error", "WARN", None]),
        }
        for rule_id in range(80)
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    factory = _RecordFactory(seed)
    raw = [factory.record(300) for _ in range(600)]
    raw += [{}, {"updated_on": _LAST_UPDATE, "year": "no id, so no failure"}]
    changes = factory.with_repeats([factory.sent() for _ in range(400)])
    responses = [
        r for pull_id in range(30) for r in factory.pull(pull_id, factory.randrange(5))
    ]
    return {
        "incident_raw": factory.with_repeats(raw),
        "incident_archive": factory.with_repeats(
            [factory.archived() for _ in range(150)]
        ),
        "feed_changes": [
            {
                **record,
                "change_id": 3 * n,
                "batch_date": date(2024, 3, factory.choice([8, 9, 12])),
            }
            for n, record in enumerate(changes)
        ],
        "feed_pages": [
            {**response, "reply_id": 2 * n, "fetched_at": factory.time()}
            for n, response in enumerate(responses)
        ],
        "offense_codes": [
            {"iucr": "0110", "primary_type": "THEFT", "description": "SIMPLE"},
            {"iucr": "0820", "primary_type": "CAF\u00c9"},
        ],
        "police_beats": [
            {"beat": beat, "sector": beat[:3], "district": f"0{beat[:2]}"}
            for beat in ("0111", "0112", "0121", "0211", "0711", "9911")
        ],
        "community_areas": _make_areas(),
        "check_rules": _make_rules(factory),
    }
