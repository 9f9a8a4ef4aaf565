"""Adapter for the operational system's tables, which use other names and have no extract date."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coverhouse.functions.numbers import parse_integer
from coverhouse.sources.schemas import SourceTable
from coverhouse.sources.stores import CsvFolder, Store

# Maps each source table to its name in the operational system.
TABLE_NAMES = {
    "policyholders": "customer",
    "products": "product",
    "employees": "employee",
    "marketing_programs": "marketing_program",
    "policies": "policy",
    "claims": "claim",
    "sales_activities": "sales_activity",
    "service_interactions": "customer_service",
    "investments": "investment",
    "investment_returns": "investment_return",
}

# Maps columns to their operational names (mostly Indonesian) where the two differ.
COLUMN_NAMES = {
    "policyholders": {
        "customer_name": "nama",
        "birth_date": "tanggal_lahir",
        "address": "alamat",
        "signup_date": "tanggal_daftar",
    },
    "products": {
        "product_name": "nama_product",
        "product_type": "jenis_product",
        "benefits": "manfaat",
        "base_premium": "premi_dasar",
    },
    "employees": {
        "employee_name": "nama",
        "birth_date": "tanggal_lahir",
        "address": "alamat",
        "job_title": "jabatan",
        "hire_date": "tanggal_masuk",
    },
    "marketing_programs": {
        "program_name": "nama_program",
        "target_amount": "target",
        "program_type": "jenis_program",
    },
    "policies": {"start_date": "tanggal_mulai", "end_date": "tanggal_berakhir"},
}

_INTEGER_TYPES = ("int", "bigint")


@dataclass(frozen=True)
class OperationalSnapshot:
    """Exposes the operational database, or its CSV dumps, as the extract for `extract_date`.

    Older dumps use their modification date as the extract date, so stale rows are not treated as
    new. Integers are first read as strings because they are often dumped as '123.0'.
    """

    store: Store
    extract_date: date
    needs_landing: ClassVar[bool] = True

    @property
    def kind(self) -> str:
        return self.store.kind

    def has(self, spark: SparkSession, name: str) -> bool:
        return name in TABLE_NAMES and self.store.has(spark, TABLE_NAMES[name])

    def read(self, spark: SparkSession, table: SourceTable) -> DataFrame:
        snapshot_date = self.extract_date
        if isinstance(self.store, CsvFolder):
            snapshot_date = min(
                snapshot_date, self.store.written_on(spark, TABLE_NAMES[table.name])
            )
        column_mapping = COLUMN_NAMES.get(table.name, {})
        raw_schema = {
            column_mapping.get(name, name): (
                "string" if dtype in _INTEGER_TYPES else dtype
            )
            for name, dtype in table.columns.items()
            if name != "extract_date"
        }

        def convert(name: str, dtype: str) -> Column:
            if name == "extract_date":
                return lit(snapshot_date)
            raw_column = col(column_mapping.get(name, name))
            return (
                parse_integer(raw_column, dtype)
                if dtype in _INTEGER_TYPES
                else raw_column
            )

        raw_table = replace(table, name=TABLE_NAMES[table.name], columns=raw_schema)
        projection = [
            convert(name, dtype).alias(name) for name, dtype in table.columns.items()
        ]
        return self.store.read(spark, raw_table).select(*projection)
