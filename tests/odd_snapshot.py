"""Generate a small snapshot of edge cases. All data is synthetic, including the malformed JSON.

The data is skewed: a third of the rows share one query, user, warehouse or text. Any value may be null, and some
rows are duplicated. Timestamps fall at coarse intervals around the dates that the plans use, so that ties and
exact boundary values are common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from querytrail.clock import DAY, HOUR, MICROSECOND, MILLISECOND, MINUTE
from querytrail.schema import TIME_COLUMNS
from querytrail.sources import snapshot
from querytrail.sources.published import PUBLISHED_SCHEMA
from tests.builders import TAGGED_HISTORY_SCHEMA, make_arrow_table, at, ms

BOUNDARY_TIMES = [
    at(time)
    for time in (
        "03-01",
        "03-09 05:30",
        "03-17 09:30",
        "03-19 15:00",
        "03-21",
        "03-24 06:30:00.250",
        "03-28",
        "03-29 18:00",
        "03-31",
        "04-01",
        "04-02 12:00",
        "04-03",
        "04-04 12:00",
    )
]
STATUSES = (
    ["FINISHED"] * 5
    + ["FAILED"] * 3
    + ["QUEUED", "QUEUED", "RUNNING", "CANCELED", "running", "PAUSED"]
)
TYPES = ["SELECT"] * 5 + [
    "INSERT",
    "INSERT",
    "MERGE",
    "CREATE",
    "REPLACE",
    "DELETE",
    "GRANT",
    "select",
]
METRICS = (
    "queue_time_ms execution_time_ms task_total_time_ms read_bytes read_cache_bytes read_files_count "
    "pruned_files_count spill_to_disk_bytes"
).split()
METRIC_TEXTS = [
    "0",
    "007",
    "999",
    "1000",
    "1000",
    "70000",
    "70000",
    "-5",
    "2.5",
    "n/a",
    "",
    "12\n",
    "1" * 16,
    "٣",
]
TEXTS = [
    "INSERT INTO {0} SELECT * FROM {1} JOIN\t{2} ON x IN (1, 2 ,3.5,'a')",
    "merge into {0} t using\r\n{1} s -- from {2}'s rows",
    "/* it's */ SELECT 'o''mur--', t1.c2, 1.2.3 FROM {0}.extra /*/ */ WHERE É = 'İ",
    "select 1 xfrom {0} join a.b from {1} /* open",
    "  ",
    "",
]
ERRORS = ["[BAD_1] No.", " \n[OTHER] x", "[bad] no", "see [BAD_1]", "[]", "", " \t"]
WRONG_TYPES = [
    {"duration": "17"},
    {"duration": 17.5},
    {"user_id": 2**63},
    {"rows_produced": True, "is_final": 1},
    {"metrics": [1]},
    {"channel_used": "{}"},
    {"user_name": {"b": [1, 2], "a": None}},
    {"Query_Id": "x", "huge": 10**30, "labels": []},
    {
        "metrics": {
            "read_bytes": 1.5,
            "on": True,
            "stages": {"b": 1, "a": [2, "é"]},
            "none": None,
        }
    },
]


class EdgeCaseRowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def hot(self, hot_value, other_values: list):
        return hot_value if self.random.random() < 1 / 3 else self.pick(other_values)

    def holes(self, row: dict) -> dict:
        return {
            name: None if self.random.random() < 0.05 else value
            for name, value in row.items()
        }

    def repeated(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def time(self) -> datetime:
        jitter = self.pick(
            [timedelta(0)] * 5 + [MILLISECOND, -MILLISECOND, MICROSECOND, -MICROSECOND]
        )
        return (
            self.hot(BOUNDARY_TIMES[9], BOUNDARY_TIMES)
            + self.random.randint(-7, 7) * 10 * MINUTE
            + jitter
        )

    def table_name(self) -> str:
        return self.pick(["c.s.t{}", "C.S.T{}", "`c`.`s`.`t{}`"]).format(
            self.random.randrange(60)
        )

    def query(self) -> dict:
        start = self.time()
        duration = self.pick(
            [
                -MINUTE,
                timedelta(0),
                MILLISECOND,
                MINUTE,
                10 * MINUTE,
                10 * MINUTE,
                HOUR,
                DAY + HOUR,
            ]
        )
        metrics = {
            name: self.pick(METRIC_TEXTS) for name in self.random.sample(METRICS, 7)
        }
        metrics["result_from_cache"] = self.pick(["true", "false", "false", "TRUE"])
        query_text = self.pick(TEXTS).format(
            self.table_name(), self.table_name(), self.table_name()
        )
        return self.holes(
            {
                "query_id": self.hot(
                    "hot", ["", "é", "HOT", *[f"q{i}" for i in range(150)]]
                ),
                "status": self.pick(STATUSES),
                "query_text": self.hot("SELECT 1 FROM c.s.t0", [query_text]),
                "query_start_time": start,
                "execution_end_time": start + duration / 2,
                "query_end_time": start + duration,
                "user_id": self.hot(1, list(range(8))),
                "user_name": self.pick(["ada@corp.example", "ADA@corp.example "]),
                "warehouse_id": self.hot("w0", ["w1", "w2", "w3", "gone"]),
                "error_message": self.pick(ERRORS),
                "metrics": self.pick([self.holes(metrics)] * 9 + [{}]),
                "is_final": self.pick([True, False]),
                "channel_used": {
                    "name": "CURRENT",
                    "version": self.pick(["7.3", "7.4"]),
                },
                "duration": duration // MILLISECOND,
                "executed_as_user_id": self.random.randrange(8),
                "plans_state": self.pick(["EXISTS", "exists"]),
                "statement_type": self.pick(TYPES),
            }
        )

    def record(self) -> dict:
        row = self.query()
        row |= {
            f"{name}_ms": self.pick([ms(row[name])] * 40 + [0, -1])
            for name in TIME_COLUMNS
        }
        return {name: value for name, value in row.items() if name not in TIME_COLUMNS}

    def json_record(self) -> dict:
        return self.record() | self.pick([{}] * 15 + WRONG_TYPES)

    def query_history(self) -> list[dict]:
        scheduled_fields = {
            "user_id": 2,
            "warehouse_id": "w0",
            "status": "FINISHED",
            "query_text": "OPTIMIZE c.s.t1",
        }
        start_times = [
            at("03-28") + run * HOUR + {3: 3, 9: 4}.get(run % 15, 0) * MINUTE
            for run in range(60)
        ]
        rows = [
            self.query() | scheduled_fields | {"query_start_time": start}
            for start in start_times
        ]
        return self.repeated(rows + [self.query() for _ in range(500)])

    def history_records(self) -> list[dict]:
        return self.repeated(
            [
                self.record() | {"record_id": i - 9, "seen_at": self.time()}
                for i in range(600)
            ]
        )

    def landed_lines(self) -> list[tuple]:
        def generate_line() -> str | None:
            payload = json.dumps(
                self.json_record(), ensure_ascii=self.pick([True, False])
            )
            return self.pick(
                [payload] * 20
                + [
                    f" {payload}\r",
                    payload[:-1],
                    payload + payload,
                    f"[{payload}]",
                    "null",
                    " ",
                    None,
                ]
            )

        return [
            (
                3 * i,
                self.hot("a.jsonl", ["b.jsonl", "c.jsonl"]),
                self.time(),
                generate_line(),
            )
            for i in range(300)
        ]

    def response_pages(self) -> list[tuple]:
        page_tokens = [f"t{i}" for i in range(30)]

        def generate_body() -> str | None:
            page = {
                "res": [self.json_record() for _ in range(self.random.randrange(4))]
                + self.pick([[], [7, None]])
            }
            payload = json.dumps(
                self.pick([page] * 5 + [{}])
                | {"next_page_token": self.pick(page_tokens + [None] * 3)}
            )
            return self.pick([payload] * 20 + [payload[:-2], "<html>", None])

        status_codes = [200] * 12 + [503]
        return [
            (
                i,
                self.time(),
                self.pick(status_codes),
                self.hot(None, page_tokens),
                generate_body(),
            )
            for i in range(150)
        ]

    def workspace_users(self) -> list[tuple]:
        teams = ["finance", "finance", "Finance", "größe", None]
        other_users = [
            (user_id, None, team, False, self.pick([True, False, None]))
            for user_id, team in enumerate(teams, 2)
        ]
        return [(1, "svc-dashboards@corp.example", "finance", True, True), *other_users]

    def warehouses(self) -> list[tuple]:
        return [
            ("w0", "main", "prod", "S", 12.0, 0),
            ("w1", "main", "prod", None, float("nan"), -1),
            ("w2", None, None, "XL", 0.5, 20),
            ("w3", "spare", "dev", "M", float("inf"), None),
        ]

    def load_requests(self) -> list[dict]:
        def generate_request() -> dict:
            return {
                "catalog_name": "main",
                "schema_name": "ops",
                "table_name": self.pick(["history"] * 9 + [""]),
                "incremental_load": self.pick([True, False]),
                "backfill_period": self.hot(
                    "7 days", ["9999 day", "24 hours", "0 hour", "7 Days", "1 week"]
                ),
                "start_time": self.time(),
                "end_time": self.time(),
                "user_ids": self.pick([[], [1, 1, 2], [None], [3, None, 99]]),
                "warehouse_ids": self.pick([[], [], ["w0", "gone", "w0"], [None]]),
                "only_current_user": self.pick([True, False, False]),
                "caller_id": self.pick([0, 1, 2]),
            }

        return [
            self.holes(generate_request()) | {"request_id": request_id}
            for request_id in range(80)
        ]


SCHEMAS = {
    "query_history": TAGGED_HISTORY_SCHEMA,
    "history_records": PUBLISHED_SCHEMA,
    "landed_lines": snapshot.LINES_SCHEMA,
    "response_pages": snapshot.PAGES_SCHEMA,
    "workspace_users": snapshot.USERS_SCHEMA,
    "warehouses": snapshot.WAREHOUSES_SCHEMA,
    "load_requests": snapshot.REQUESTS_SCHEMA,
}


def write_edge_case_snapshot(output_dir: Path, seed: int = 0) -> Path:
    generator = EdgeCaseRowGenerator(seed)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, getattr(generator, name)()),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def write_snapshot(output_dir: Path, **rows_by_table: list) -> Path:
    """Write a snapshot from rows keyed by table name. Unspecified tables are written empty."""
    lineage_schemas = {
        "table_columns": snapshot.CATALOG_SCHEMA,
        "job_statements": snapshot.JOB_STATEMENTS_SCHEMA,
    }
    for name, schema in (SCHEMAS | lineage_schemas).items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return output_dir
