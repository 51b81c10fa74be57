"""Generate a small landing dataset in which nearly every value is an edge case.

All names, addresses and malformed response bodies are synthetic. Values are sampled from small
pools so that duplicates, ties, overlaps and cycles are common.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta, timezone
from random import Random
from typing import Any

PULLS = {
    2: datetime(2024, 3, 31, 23, 59, tzinfo=UTC),
    3: datetime(2024, 5, 1, tzinfo=UTC),
    9: datetime(2024, 6, 30, 12, tzinfo=UTC),
}

BLANKS = [" ", "", None]
EMAILS = [
    *(f"p{n}@x.test" for n in range(8)),
    "P1@X.test",
    "\u2003p2@x.test\u3000",
    "\x1cp3@x.test",
]
EMAILS += ["É@x.test", "é@x.test", *BLANKS]
NAMES = [
    "Atlas",
    "Borealis",
    "Cirrus",
    "基盤 🚀",
    "atlas",
    "Atlas\xa0",
    "Atlsa",
    "Boreals",
    "基盤",
    "A",
]
NAMES += ["L" * 81, "L" * 79 + "x", *BLANKS]
TEXTS = ["fix", 'say "hi"\n\tto\\you', "ñ 🚀 \u2028", *BLANKS]
NUMERIC_STRINGS = [
    "7",
    " 0042 ",
    "+5",
    "-0",
    "12.5",
    "1e3",
    "9223372036854775808",
    "٣",
    "\t8",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-02-30T10:00:00Z",
    "2024-03-05",
    "2024-03-05T10:00:00",
]
INVALID_TIMESTAMPS += ["2024-03-05T25:00:00Z", "2024-3-5T10:00:00Z"]
DURATIONS = [
    None,
    0,
    -90,
    -1,
    18,
    54,
    90,
    450,
    1800,
    1800,
    3600,
    3600,
    3601,
    7200,
    86400,
    86401,
    4_000_000,
]
WRONG_TYPE_VALUES = [None, 5, 1.5, "text", True, [], [1], {}, {"id": 1}]
INVALID_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    '{"values": [{"id": 1}',
    "{} junk",
    "{'values': []}",
    "{}]}",
]
DAYS = [
    date(2024, 1, 1) + timedelta(days) for days in (-3, 0, 89, 90, 91, 92, 179, 184)
]


class DirtyDataGenerator(Random):
    def tables(self) -> dict[str, list[dict]]:
        return {
            "time_entries": self._landed(self._entry() for _ in range(500)),
            "people": self._landed(self._person() for _ in range(70)),
            "projects": self._landed(self._project() for _ in range(60)),
            "assignments": self._landed(self._assignment() for _ in range(150)),
            "work_contracts": self._landed(self._work_contract() for _ in range(80)),
            "time_offs": self._landed(
                self._range() | {"kind": "leave"} for _ in range(60)
            ),
            "report_pages": self._landed(self._report_response() for _ in range(120)),
            "collection_pages": self._landed(
                self._collection_response() for _ in range(220)
            ),
            "stored_entries": [self._stored_entry() for _ in range(60)] * 2,
            "stored_assignments": [
                self._assignment() | {"legacyCode": self.choice(TEXTS)}
                for _ in range(50)
            ],
            "job_roles": [{"id": 1, "name": "Lead", "standardRate": 77.5}, {"id": 2}],
            "sync_manifest": [
                {"table_name": "plan_people", "run_order": 1, "endpoint": "people"},
                {"table_name": "plan_absent", "run_order": 2, "endpoint": "absent"},
                {
                    "table_name": "plan_assignments",
                    "run_order": 2,
                    "endpoint": "assignments",
                },
                {"table_name": "plan_actuals", "run_order": 2, "endpoint": "people"},
                {
                    "table_name": "tracked_time",
                    "run_order": 3,
                    "endpoint": "people",
                    "source_kind": "tracker",
                },
                {
                    "table_name": "plan odd/things",
                    "run_order": 4,
                    "endpoint": "odd/things",
                    "source_kind": "planner",
                },
            ],
        }

    def _landed(self, rows: Any) -> list[dict]:
        rows = list(rows)
        sequence_numbers = self.sample(range(-1000, 100_000), len(rows))
        extract_numbers = self.choices(list(PULLS), k=len(rows))
        return [
            row | {"seq": seq, "extract_no": extract_no, "pulled_at": PULLS[extract_no]}
            for row, seq, extract_no in zip(
                rows, sequence_numbers, extract_numbers, strict=True
            )
        ]

    def _id(self, count: int) -> int | None:
        return self.choice([None, *range(count)])

    def _text_id(self, prefix: str, count: int) -> str | None:
        return (
            self.choice([None, ""])
            if self.random() < 0.15
            else f"{prefix}{self.randrange(count)}"
        )

    def _flag(self) -> bool | None:
        return self.choice([True, False, None])

    def _amount(self) -> float | None:
        return self.choice([None, 0.0, 0.1, -12.5, 99.99, 1000.0])

    def _moment(self) -> datetime | None:
        return self.choice([None, *PULLS.values()])

    def _some(self, factory: Any) -> list | None:
        return self.choice(
            [None, [], [None], [factory()], [factory(), None, factory(), factory()]]
        )

    def _interval(self) -> dict:
        tz = timezone(timedelta(minutes=self.choice([0, 0, -360, 330])))
        start = datetime.combine(self.choice(DAYS), datetime.min.time(), UTC)
        start += timedelta(
            minutes=15 * self.randrange(-8, 20),
            microseconds=self.choice([0, 0, 0, 500_001]),
        )
        duration = self.choice(DURATIONS)
        end = start + timedelta(
            seconds=(duration or 0) + self.choice([0, 0, 0, 1, 1.5, -2])
        )
        timestamps = [
            ts.astimezone(tz).isoformat().replace("+00:00", "Z") for ts in (start, end)
        ]
        timestamps = [
            self.choice(INVALID_TIMESTAMPS) if self.random() < 0.12 else ts
            for ts in timestamps
        ]
        return {"start": timestamps[0], "end": timestamps[1], "duration": duration}

    def _entry(self) -> dict:
        return {
            "_id": self._text_id("e", 220),
            "id": self._text_id("e", 220),
            "userId": self._text_id("u", 5),
            "projectId": self._text_id("p", 4),
            "clientId": self._text_id("c", 2),
            "taskId": self._text_id("t", 2),
            **{
                name: self.choice(TEXTS)
                for name in ("description", "userName", "clientName", "taskName")
            },
            "userEmail": self.choice(EMAILS),
            "projectName": self.choice(NAMES),
            "billable": self._flag(),
            "billableAmount": self._amount(),
            "costAmount": self._amount(),
            "timeInterval": None if self.random() < 0.04 else self._interval(),
            "tags": self._some(lambda: {"name": self.choice(TEXTS)}),
        }

    def _audit_times(self) -> dict:
        return {"createdAt": self._moment(), "updatedAt": self._moment()}

    def _tags(self) -> list | None:
        return self._some(lambda: {"id": self._id(3), "name": self.choice(TEXTS)})

    def _person(self) -> dict:
        return self._audit_times() | {
            "id": self._id(14),
            "firstName": self.choice(TEXTS),
            "email": self.choice(EMAILS),
            "teamId": self._id(2),
            "managerId": self._id(15),
            "isArchived": self._flag(),
            "skills": self._some(lambda: {"id": self._id(3), "level": self._id(2)}),
        }

    def _project(self) -> dict:
        return self._audit_times() | {
            "id": self._id(7),
            "name": self.choice(NAMES),
            "budget": self.choice([None, 0.0, -3.9, 0.2, 1000.0, 1e19, 2.0**63]),
            "isArchived": self._flag(),
            "costCentre": self.choice(NUMERIC_STRINGS),
            "externalRefs": self._some(lambda: self.choice(NUMERIC_STRINGS)),
            "tags": self._tags(),
            "customFields": self.choice(
                [None, {"region": self.choice(TEXTS), "priority": self._id(2)}]
            ),
        }

    def _range(self) -> dict:
        return {
            "id": self._id(60),
            "personId": self._id(15),
            "startDate": self.choice([None, *DAYS]),
            "endDate": self.choice([None, date(2099, 12, 31), *DAYS]),
            "minutesPerDay": self.choice([None, None, 0, -60, 120, 480]),
        }

    def _assignment(self) -> dict:
        details = {
            "projectId": self._id(8),
            "roleId": self._id(4),
            "isBillable": self._flag(),
        }
        return (
            self._range()
            | self._audit_times()
            | details
            | {"note": self.choice(TEXTS), "tags": self._tags()}
        )

    def _work_contract(self) -> dict:
        return self._range() | {
            "roleId": self._id(4),
            "costPerHour": self._amount(),
            "updated_at": self._moment(),
        }

    def _stored_entry(self) -> dict:
        return self._audit_times() | {
            "entry_id": self._text_id("e", 40),
            "user_email": self.choice(EMAILS),
            "project_name": self.choice(NAMES),
            "date": self.choice([None, *DAYS]),
            "duration_seconds": self.choice(DURATIONS),
            "is_billable": self._flag(),
            "approval_state": self.choice(TEXTS),
        }

    def _odd_thing(self) -> dict:
        keys = self.sample(
            ["a.b", "with space", "back`tick", "seq", "place", "_place", "select", "ü"],
            2,
        )
        return {
            "id": self._id(5),
            "void": None,
            "nested": {self.choice("xyz"): [{"deep": 1}]},
        } | dict.fromkeys(keys, 1)

    def _as_json(self, record: dict, error_rate: float) -> Any:
        if self.random() < 0.04:
            return self.choice([None, 3, "{}", [record.get("id")]])
        fields = {key: value for key, value in record.items() if self.random() > 0.1}
        return {
            key: self.choice(WRONG_TYPE_VALUES) if self.random() < error_rate else value
            for key, value in fields.items()
        }

    def _response(self, payload: dict) -> dict:
        body = json.dumps(
            payload,
            default=lambda value: value.isoformat(),
            ensure_ascii=self.random() < 0.5,
        )
        return {
            "slice_no": self.randrange(3),
            "page_no": self.randint(1, 4),
            "status": 200 if self.random() < 0.75 else self.choice([None, 429, 500]),
            "body": body if self.random() < 0.85 else self.choice(INVALID_BODIES),
        }

    def _report_response(self) -> dict:
        entries = [
            self._as_json(self._entry(), 0.05)
            for _ in range(self.choice([0, 2, 5, 5, 5, 5, 6]))
        ]
        payload = (
            {"timeentries": entries}
            if self.random() < 0.93
            else self.choice([{}, {"timeentries": 5}])
        )
        return self._response(payload) | {"page_size": self.choice([3, 4])}

    def _collection_response(self) -> dict:
        factories = {
            "people": self._person,
            "projects": self._project,
            "assignments": self._assignment,
            "odd/things": self._odd_thing,
        }
        endpoint = self.choice(list(factories))
        records = [
            self._as_json(factories[endpoint](), 0.01) for _ in range(self.randrange(5))
        ]
        payload = {
            "values": records,
            "nextCursor": self.choice(["a", "a", "b", "b", "A", "", None]),
        }
        cursor = self.choice([None, None, "a", "b", ""])
        return self._response(payload) | {
            "endpoint": endpoint,
            "request_cursor": cursor,
        }
