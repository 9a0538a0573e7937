"""Generate small edge-case tables that conform to the ERP schemas.

Values are sampled from small pools, so ties, duplicates, nulls and exact boundary values are common.
All data is synthetic, including the passwords and the malformed manifests.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from lakeferry import erp

Row = dict[str, Any]

BOUNDARY_TIMESTAMPS = (
    *erp.LOAD_DATES,
    datetime(2025, 2, 19),
    datetime(2025, 2, 25),
    datetime(2025, 2, 28, 23, 58),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 15),
    datetime(2025, 3, 25),
    datetime(2025, 3, 30),
)
OFFSETS = (
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(seconds=30),
    timedelta(hours=1),
    timedelta(hours=24),
    timedelta(hours=36),
)
EXTREME_TIMESTAMPS = (
    datetime(1900, 1, 1, 0, 0, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(9999, 12, 1, 0, 0, 0, 1),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "a",
    "A",
    " a",
    "a||b",
    "é",
    "é",
    "two\nlines",
    "\U0001f600",
    "～",
    "it's",
)
DISTRICTS = ("d1", "D1", "d 2", "a/b", "..", "", "50%", "dé*")
ERROR_MESSAGES = (
    None,
    "",
    "no separator",
    ": nameless",
    "LockError: waited: long",
    "LockError:tight",
    "lockerror: lower case",
    "ConnectError: url;PassWord=made-up;pwd=;token=x&y (mytoken=z) toKen=kept",
    "ConnectError: password=pwd=nested\nToken=***",
)
SLICE_COUNT_VALUES = (
    None,
    "",
    "1",
    "4",
    " 2 ",
    "0",
    "000",
    "007",
    "-2",
    "+3",
    "four",
    "1234567890",
    "\t4",
    "4\n",
    "٤",
)
KEY_LISTS = (None, "", "a", " a, ,b ", ",", "a,,b,", "\ta")


class EdgeCaseTableGenerator:
    """Generate all ERP tables from one seed. If ``stamps`` is false, every change timestamp is null."""

    def __init__(self, seed: int, stamps: bool = True) -> None:
        self._random = random.Random(seed)
        self._stamps = stamps
        ledger_rows = self._ledger()
        self.tables: dict[str, list[Row]] = {
            "fuel_customer": [
                self._customer(customer_id) for customer_id in range(-3, 40)
            ],
            "tank": self._distinct(150, ["tank_id", "row_start"], self._tank),
            "customer_address": self._distinct(
                150, ["customer_id", "address_id", "row_start"], self._address
            ),
            "delivery_line_item": self._repeat([self._line() for _ in range(200)]),
            "tank_reading": self._repeat([self._reading() for _ in range(400)]),
            "delivery_route": [
                {"route_id": route_id, "district": "d1"} for route_id in range(3)
            ],
            "product_catalog": [
                {"product_id": product_id, "product_name": self._pick(EDGE_CASE_TEXTS)}
                for product_id in range(3)
            ],
            "price_tier": self._distinct(
                60, ["product_id", "tier_code", "effective_date"], self._price
            ),
            "table_spec": [self._spec(spec_id) for spec_id in range(-5, 200)],
            "ingestion_ledger": self._repeat(ledger_rows),
            "landed_customer": self._repeat(
                self._distinct(
                    400,
                    ["_ingest_run_id", "customer_id"],
                    lambda: self._landed(ledger_rows),
                )
            ),
            "landing_file": list(
                {
                    file["file_path"]: file
                    for run in ledger_rows
                    for file in self._files(run)
                }.values()
            ),
            "erasure_request": [
                {
                    "request_id": request_id,
                    "customer_id": customer_id,
                    "requested_at": self._time(),
                }
                for request_id, customer_id in enumerate([1, 1, 2, 3, 7, 999, None])
            ],
        }

    def _pick[T](self, values: Sequence[T]) -> T:
        return self._random.choice(values)

    def _time(self) -> datetime:
        return self._pick(BOUNDARY_TIMESTAMPS) + self._pick((-1, 1)) * self._pick(
            OFFSETS
        )

    def _stamp(self, observed_at: datetime) -> datetime | None:
        """Return a change timestamp, usually close to ``observed_at``.

        Far-future outliers are limited to later rows so that they do not stall all the early runs.
        """
        outlier = self._pick(
            EXTREME_TIMESTAMPS
            if observed_at > erp.LOAD_DATES[2]
            else EXTREME_TIMESTAMPS[:2]
        )
        nearby_timestamps = [
            observed_at + sign * offset for offset in OFFSETS for sign in (-1, -1, 1)
        ]
        return (
            self._pick([None, None, outlier, *nearby_timestamps])
            if self._stamps
            else None
        )

    def _id(self, limit: int) -> int | None:
        return self._pick([None, -1, 1, 1, 1, 2**40, *range(limit)])

    def _version(self) -> Row:
        start = self._time()
        end = self._pick([None, None, self._time(), start + timedelta(days=10)])
        return {"modified_date": self._stamp(start), "row_start": start, "row_end": end}

    def _repeat(self, rows: list[Row]) -> list[Row]:
        rows = (
            rows
            + self._random.choices(rows, k=len(rows) // 5)
            + [rows[0]] * (len(rows) // 4)
        )
        return self._random.sample(rows, len(rows))

    def _distinct(
        self, count: int, key_columns: list[str], row_factory: Callable[[], Row]
    ) -> list[Row]:
        return list(
            {
                tuple(row[key] for key in key_columns): row
                for row in (row_factory() for _ in range(count))
            }.values()
        )

    def _customer(self, customer_id: int) -> Row:
        return {
            "customer_id": customer_id,
            "district": self._pick(DISTRICTS),
            "customer_name": self._pick(EDGE_CASE_TEXTS[:3]),
            "account_type": self._pick(["home"] * 5 + [None]),
            "tier_code": self._pick(["a", "a", "A", None]),
            "credit_limit": self._pick(
                [None, Decimal("-0.50"), Decimal("0.00"), Decimal("0.00")]
            ),
            "is_active": self._pick([True, True, True, False, None]),
            "merged_into_id": self._pick(
                [None, customer_id + 1, customer_id + 1, self._id(45)]
            ),
            "contact": self._pick(
                [
                    None,
                    {"email": None, "phone": None},
                    {"email": self._pick(EDGE_CASE_TEXTS), "phone": "1"},
                ]
            ),
            "tags": self._pick([None, [], [None], ["b", "a"]]),
            "notes": self._pick(EDGE_CASE_TEXTS),
            "row_version": self._pick([b"", b"\x00", b"\xff\xfe"]),
            "modified_date": self._stamp(self._time()),
        }

    def _tank(self) -> Row:
        return self._version() | {
            "tank_id": self._id(12) or 0,
            "customer_id": self._id(45),
            "serial_no": self._pick(EDGE_CASE_TEXTS),
            "capacity_gal": self._pick([None, 0, 275]),
            "ownership": self._pick(EDGE_CASE_TEXTS),
            "installed_on": self._pick([None, date(2022, 1, 1)]),
        }

    def _address(self) -> Row:
        return self._version() | {
            "customer_id": self._id(15) or 0,
            "address_id": self._pick([0, 1]),
            "address_kind": self._pick([None, None, "site"]),
            "street": self._pick([None, None, "", " "]),
            "route_id": self._pick([None, None, 1, 7]),
        }

    def _line(self) -> Row:
        return self._version() | {
            "delivery_id": self._pick([-(2**63), 2**63 - 1, *range(-5, 40)]),
            "line_number": self._pick([None, -(2**31), 1, 2]),
            "customer_id": self._id(45),
            "tank_id": self._id(15),
            "product_id": self._id(4),
            "tier_code": self._pick([None, "a", "a", "a ", "", "\U0001f600"]),
            "delivered_at": self._pick([None, self._time(), self._time()]),
            "quantity": self._pick([None, Decimal("-1.5"), Decimal("999999999.9")]),
            "unit_price": self._pick([None, Decimal("0.0001")]),
        }

    def _reading(self) -> Row:
        start = self._time()
        return {
            "tank_id": self._id(14) or 1,
            "sensor_id": self._pick(EDGE_CASE_TEXTS[:4]),
            "reading_timestamp": self._stamp(start),
            "level_pct": self._pick(
                [
                    None,
                    Decimal("-1.0"),
                    Decimal("0.0"),
                    Decimal("100.0"),
                    Decimal("100.1"),
                ]
            ),
            "temperature_c": self._pick([None, float("nan"), float("inf"), 1.5]),
            "alarm_codes": self._pick([None, [], [None], ["low"]]),
            "raw_frame": self._pick([None, b"", b"\xff"]),
            "row_start": start,
        }

    def _price(self) -> Row:
        return {
            "product_id": self._pick([0, 1, 3]),
            "tier_code": self._pick(["a", "A", ""]),
            "effective_date": self._time().date(),
            "list_price": self._pick([None, Decimal("99999.9999"), Decimal("1.2345")]),
        }

    def _table(self) -> Row:
        return {
            "source_catalog": self._pick(["erp"] * 5 + ["ERP"]),
            "source_schema": self._pick([DISTRICTS[0]] * 6 + list(DISTRICTS[:5])),
            "source_table": self._pick(["fuel_customer"] * 3 + ["tank"]),
        }

    def _spec(self, spec_id: int) -> Row:
        blank_overrides = {
            self._pick(
                ["source_catalog", "source_table", "landing_root", *range(12)]
            ): self._pick([None, ""])
        }
        return (
            self._table()
            | {
                "spec_id": spec_id,
                "pk_columns": self._pick(KEY_LISTS),
                "watermark_column": self._pick([None, "", " ", "stamp", "stamp"]),
                "load_type": self._pick(["full", "incr"] * 4 + [None, "FULL", "incr "]),
                "num_partitions": self._pick(SLICE_COUNT_VALUES),
                "landing_root": self._pick(["/lake", "/lake/"]),
            }
            | {
                name: value
                for name, value in blank_overrides.items()
                if isinstance(name, str)
            }
        )

    def _ledger(self) -> list[Row]:
        rows = []
        for run_number in range(260):
            table = self._table()
            start = self._time()
            load_type = self._pick(["incr", "incr", "incr", "full"])
            run_id = f"{self._pick(EDGE_CASE_TEXTS[3:5] + EDGE_CASE_TEXTS[-3:-1])}{run_number}"
            partition_suffix = (
                f"/ingestion_date={start.date()}/run_id={run_id}"
                if load_type == "incr"
                else ""
            )
            run = table | {
                "pk_columns": "id",
                "watermark_column": self._pick([None, "stamp", "stamp", "Stamp"]),
                "load_timestamp": start,
                "load_type": load_type,
                "run_id": run_id,
                "landing_path": f"/lake/{table['source_schema']}/{table['source_table']}/load_type={load_type}{partition_suffix}",
            }
            for status in self._pick(
                [["SUCCESS"]] * 6
                + [["FAILED"]] * 3
                + [["SUCCESS", "FAILED"], ["success"]]
            ):
                outcome = {
                    "last_watermark_value": self._stamp(start),
                    "rows_loaded": self._pick(
                        [-1, 0, 1, 2, 2, 3, 20, 20, 160, 161, 2**40]
                    ),
                    "error_message": self._pick(ERROR_MESSAGES),
                }
                rows.append(run | outcome | {"load_status": status})
        return rows

    def _landed(self, ledger_rows: list[Row]) -> Row:
        run = self._pick(ledger_rows)
        return self._customer(self._pick([1] * 20 + list(range(50)))) | {
            "_ingest_run_id": self._pick([run["run_id"]] * 9 + ["crashed"]),
            "_ingest_load_ts": run["load_timestamp"],
            "_ingest_load_type": run["load_type"],
            "_ingest_source_table": f"erp.{run['source_schema']}.fuel_customer",
        }

    def _files(self, run: Row) -> list[Row]:
        folder = run["landing_path"] + self._pick([""] * 9 + ["-crashed"])
        names = self._random.sample(
            [
                "a.parquet",
                "b.parquet",
                "c.parquet.tmp",
                "x_metadata.json",
                "sub/d.parquet",
            ],
            3,
        )
        sizes = (0, 1, 20 << 20, (32 << 20) - 1, 32 << 20)
        files = [
            {"file_path": f"{folder}/{name}", "file_text": self._pick([None, "{}"])}
            for name in names
        ]
        if self._random.random() < 0.9:
            files.append(
                {
                    "file_path": f"{folder}/_metadata.json",
                    "file_text": self._manifest(run),
                }
            )
        modified_at = self._time()
        return [
            file | {"size_bytes": self._pick(sizes), "modified_at": modified_at}
            for file in files
        ]

    def _manifest(self, run: Row) -> str | None:
        watermark = run["last_watermark_value"] and str(run["last_watermark_value"])
        manifest = run | {
            "new_watermark": watermark,
            "load_timestamp": run["load_timestamp"].isoformat(),
        }
        del manifest["last_watermark_value"]
        invalid_timestamps = (
            "2025-02-30 00:00:00",
            "2025-03-01",
            "2025-03-01T00:00:00",
            "2025-03-01 24:00:00",
            "2025-03-01 00:00:00Z",
        )
        field_overrides = (
            {"rows_loaded": self._pick(["2", 2.0, 1e3, True, None, 2**63, [2]])},
            {
                "new_watermark": self._pick(
                    [
                        *invalid_timestamps,
                        None,
                        5,
                        "2025-03-01 00:00:00.1234567",
                        "2025-03-09 02:30:00.5",
                    ]
                )
            },
            {"run_id": self._pick([None, 7, {"id": "x"}, "other"])},
            {"source_table": self._pick([None, 7, "", "only in a manifest"])},
            {
                "last_watermark": self._pick(
                    [
                        *invalid_timestamps,
                        "2025-03-01 00:00:00\n",
                        "2025-03-01 00:00:00",
                    ]
                )
            },
            {"RUN_ID": "ignored", "nested": {"run_id": "ignored"}},
            {},
            {},
        )
        text = json.dumps(
            manifest | self._pick(field_overrides),
            ensure_ascii=self._pick([True, False]),
        )
        malformed_texts = (
            None,
            "",
            " ",
            "null",
            "[]",
            f"[{text}]",
            text[:-1],
            text + "}",
            text + text,
            f"{text},{text}",
            f"{text} x",
        )
        return self._pick([text, f" \n{text}\r\n", text, self._pick(malformed_texts)])


def write_tables(tables: dict[str, list[Row]], reference_dir: str, folder: Path) -> str:
    """Write the tables as Parquet using the schemas of those in ``reference_dir``. Missing values are null."""
    for table in erp.SCHEMAS:
        schema = pq.read_schema(
            erp.get_table_path(reference_dir, table)
        ).remove_metadata()
        pq.write_table(
            pa.Table.from_pylist(tables.get(table, []), schema),
            erp.get_table_path(str(folder), table),
        )
    return str(folder)
