"""Synthetic source tables for tests. All names, addresses and claims are fictitious."""

from __future__ import annotations

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coverhouse.sources.schemas import SOURCE_TABLES, DeliveryMode

OCTOBER = date(2024, 10, 1)
JANUARY = date(2025, 1, 1)
APRIL = date(2025, 4, 1)
TODAY = date(2025, 7, 9)
EXTRACT_DATES = (OCTOBER, JANUARY, APRIL, TODAY)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(15,4)": pa.decimal128(15, 4),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet, defaulting `extract_date` to `TODAY` and other columns to null."""
    columns = SOURCE_TABLES[table].columns
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([{"extract_date": TODAY} | r for r in rows], schema), path
    )


def write_tables(output_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write all source tables to Parquet. Tables missing from `rows_by_table` are written empty."""
    assert rows_by_table.keys() <= SOURCE_TABLES.keys()
    for table in SOURCE_TABLES:
        write_rows(output_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(output_dir)


def _dates_around(*anchors: str, offsets=(-1, 0, 1)) -> list[date]:
    return [
        date.fromisoformat(day) + timedelta(offset)
        for day in anchors
        for offset in offsets
    ]


def _parse_amounts(text: str) -> list[Decimal]:
    return [Decimal(amount) for amount in text.split()]


_TEXTS = [
    "Ana Budi",
    " ana  BUDI ",
    "ÉKA\tPutri",
    "éka putri",
    'a,"b"\\\r\nc',
    "",
    " ",
    "😀",
]
_EVENT_DATES = _dates_around(
    "2020-01-01", "2024-07-09", "2025-01-09", "2025-06-09", "2025-07-09"
)
_EVENT_DATES += _dates_around("2024-02-29", "2024-12-31", "2030-12-31") + [
    date(1900, 1, 1)
]
_AMOUNTS = _parse_amounts(
    "0 -10.01 0.99 1 700 499999.99 500000 1999999.99 2000000 1000000.50 1800000"
)
_TIMESTAMPS = [
    start + timedelta(hours=hours, microseconds=micros)
    for start in (datetime(2025, 3, 6, 2, 30), datetime(2024, 7, 8, 23, 30))
    for hours in (0, 1, 72, 120, 144, 216, 400)
    for micros in (0, 1)
] + [datetime(1969, 12, 31, 12), datetime(2031, 1, 1)]

# Keep cardinality low so ties are common. Most values are boundary cases for a business rule.
_VALUES_BY_COLUMN = {
    "birth_date": _dates_around(
        "2000-02-29", "1985-07-09", "2028-01-01", offsets=(0, 1)
    ),
    "referral_code": ["REF-1", "REF-2", "", None],
    "product_type": [
        "Asuransi Jiwa",
        "Asuransi Properti",
        "Asuransi Kendaraan",
        "Other",
        "",
    ],
    "department": ["Sales", "Customer Service", "sales"],
    "claim_type": ["Theft", "Disability", "Accident", "theft", ""],
    "activity_type": [
        "Initial Contact",
        "Product Presentation",
        "Contract Signing",
        "Other",
    ],
    "interaction_type": ["Keluhan", "Keluhan", "keluhan", "Pertanyaan"],
    "complaint_category": ["Harga", "Produk", ""],
    "channel": ["Email", "email", "Walk-in", ""],
    "investment_type": ["Equity Fund", "Sharia Fund", "Other"],
    "risk_level": ["High", "Medium"],
    "policies.status": ["Active", "Matured", "Lapsed", "Terminated", "active"],
    "claims.status": ["Submitted", "Approved", "Paid", "Rejected", "Paid "],
    "sales_activities.status": ["Completed"] * 6
    + ["Scheduled", "Postponed", "Cancelled"],
    "service_interactions.status": ["Closed", "Open", "closed"],
    "return_percentage": _parse_amounts("-100 -150 0 0.01 1.5 1.5 -2.25 3 10 99.99"),
    "int": [-5, 0, 1, 5, 6, 30, 60],
    "boolean": [True, False],
    "string": _TEXTS,
    "date": _EVENT_DATES,
    "timestamp_ntz": _TIMESTAMPS,
}
_IDS = {
    "customer_id": [-1, 0, 2**40, *range(1, 25)],
    "product_id": list(range(4)),
    "employee_id": list(range(12)),
    "program_id": list(range(8)),
    "policy_id": ["", "é", *(f"P{n}" for n in range(120))],
    "claim_id": [f"C{n}" for n in range(300)],
    "activity_id": ["￿", "😀", *(f"A{n}" for n in range(900))],
    "service_id": [f"S{n}" for n in range(250)],
    "investment_id": ["￿", "😀", *(f"I{n}" for n in range(150))],
    "return_id": [f"R{n}" for n in range(500)],
    "customer_key": list(range(-3, 200, 2)),
}


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write random source tables with nulls, duplicates, ties and orphaned foreign keys.

    Foreign keys are skewed: one value accounts for about a third of the rows.
    """
    rng = random.Random(seed)

    def generate_value(table: str, column: str):
        dtype = SOURCE_TABLES[table].columns[column]
        if (
            column not in ("valid_from", "is_current", "extract_date")
            and rng.random() < 0.08
        ):
            return None
        if column in _IDS:
            orphan_id = 999 if dtype == "bigint" else "unknown"
            ids = [*_IDS[column], orphan_id]
            return ids[3] if rng.random() < 1 / 3 else rng.choice(ids)
        if column == "extract_date":
            return rng.choice(EXTRACT_DATES) - timedelta(rng.choice((0, 0, 1, 89)))
        value_pools = (
            _VALUES_BY_COLUMN.get(name) for name in (f"{table}.{column}", column, dtype)
        )
        return rng.choice(next(filter(None, value_pools), _AMOUNTS))

    def generate_rows(table: str, key) -> list[dict]:
        spec = SOURCE_TABLES[table]
        columns = list(spec.columns)[1:]
        row = {spec.id_column: key} | {
            name: generate_value(table, name) for name in columns
        }
        if spec.delivery is not DeliveryMode.VERSIONS:
            return [row] * (
                1 if spec.delivery is DeliveryMode.ONCE else rng.choice((1, 1, 3))
            )
        extract_dates = EXTRACT_DATES
        if table == "claims":
            extract_dates = sorted(
                {generate_value(table, "extract_date") for _ in range(3)}
            )
        rows, versions = [], [row]
        for extract_date in extract_dates:
            changed_column = rng.choice(columns)
            new_version = versions[-1] | {
                changed_column: generate_value(table, changed_column)
            }
            versions.append(rng.choice([*versions[-2:], new_version]))
            rows += [versions[-1] | {"extract_date": extract_date}] * rng.choice(
                (0, 1, 1, 1, 1, 2)
            )
        return rows

    tables = {
        name: [row for key in _IDS[spec.id_column] for row in generate_rows(name, key)]
        for name, spec in SOURCE_TABLES.items()
        if spec.id_column in _IDS
    }
    latest_by_customer = {row["customer_id"]: row for row in tables["policyholders"]}
    for row in tables["legacy_customer_dim"]:
        if row["customer_id"] in latest_by_customer and rng.random() < 0.7:
            row.update(latest_by_customer[row["customer_id"]])
    duplicates = [row for row in tables["policyholders"] if row["customer_id"] % 3 == 0]
    corrections = [
        row
        for row in tables["policyholder_redeliveries"]
        if row["customer_id"] % 3 == 1
    ]
    tables["policyholder_redeliveries"] = duplicates + corrections
    for table_rows in tables.values():
        rng.shuffle(table_rows)
    return write_tables(output_dir, tables)
