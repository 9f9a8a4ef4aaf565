import csv
import os
import re
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from coverhouse.operators.summaries import union_by_name
from coverhouse.plans.dimensions import CUSTOMER, all_versions, load_dimension
from coverhouse.quality.completeness import check_sources_present
from coverhouse.sources.catalog import Sources, open_sources
from coverhouse.sources.operational import OperationalSnapshot
from coverhouse.sources.schemas import (
    POLICIES,
    PRODUCTS,
    SALES_ACTIVITIES,
    SERVICE_INTERACTIONS,
)
from coverhouse.sources.stores import CatalogSchema, CsvFolder
from tests.compare import assert_tables_equal, records, values
from tests.made_up import APRIL, JANUARY, TODAY


def test_failed_backup_preserves_previous_backup(spark, awkward, tmp_path):
    backups = CsvFolder(str(tmp_path))
    backups.write(open_sources(spark, awkward).read("products"), "products")
    original_df = Sources(spark, (backups,)).read("products")
    with pytest.raises(Exception, match="disk full"):
        backups.write(
            original_df.selectExpr("string(raise_error('disk full'))"), "products"
        )
    assert_tables_equal(Sources(spark, (backups,)).read("products"), original_df)


def test_stale_dump_does_not_overwrite_dimension_history(
    spark, tables, warehouse, tmp_path
):
    source_dir = tables(
        policyholders=[{"customer_id": 1, "address": "new", "extract_date": APRIL}]
    )
    load_dimension(warehouse, open_sources(spark, source_dir), CUSTOMER)
    dump_path = tmp_path / "customer.csv"
    dump_path.write_text(
        "customer_id,nama,tanggal_lahir,alamat,referral_code,tanggal_daftar\n1,,,old,,"
    )
    os.utime(dump_path, (0, datetime(2025, 1, 1, 12).timestamp()))
    stale_sources = Sources(
        spark, (OperationalSnapshot(CsvFolder(str(tmp_path)), TODAY),)
    )
    assert values(stale_sources.read("policyholders"), "extract_date") == [JANUARY]
    load_dimension(warehouse, stale_sources, CUSTOMER)
    assert values(all_versions(warehouse, CUSTOMER), "address") == ["new"]


def test_csv_without_multiline_records_is_splittable(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    lines = [
        ",".join(PRODUCTS.columns),
        *(f'{n},"a, ""b""",,,,2025-07-09' for n in range(900)),
    ]
    (tmp_path / "products.csv").write_text("\n".join(lines))
    products_df = Sources(spark, (CsvFolder(str(tmp_path)),)).read("products")
    assert len(set(values(products_df, "spark_partition_id()"))) > 4
    assert values(products_df, "product_id", "product_name") == [
        (n, 'a, "b"') for n in range(900)
    ]


def test_batches_split_view_within_its_date_range(spark, awkward):
    view = open_sources(spark, awkward).delivered(through=APRIL)
    batch_dfs = [batch.read("claims") for batch in view.batches([TODAY, JANUARY])]
    assert_tables_equal(union_by_name(batch_dfs), view.read("claims"))


def test_catalog_tables_are_read_with_declared_schema(spark, awkward):
    products_df = open_sources(spark, awkward).read("products")
    products_df.select(*reversed(products_df.columns)).write.saveAsTable(
        "default.products"
    )
    assert_tables_equal(
        Sources(spark, (CatalogSchema("default"),)).read("products"), products_df
    )


def test_empty_and_undeclared_sources_are_present_but_only_nonempty_are_ready(
    spark, tables
):
    source_dir = tables()
    spark.range(3).write.parquet(f"{source_dir}/premium_payments.parquet")
    report_df = check_sources_present(
        spark, source_dir, ["claims", "premium_payments", "refunds"]
    )
    assert values(report_df, "source_name", "is_present", "row_count", "is_ready") == [
        ("claims", True, 0, False),
        ("premium_payments", True, 3, True),
        ("refunds", False, None, False),
    ]


def test_operational_snapshot_renames_and_casts_columns_and_adds_extract_date(
    spark, tmp_path
):
    # These dumps contain synthetic test data.
    (tmp_path / "product.csv").write_bytes(
        b"product_id,nama_product,jenis_product,manfaat,premi_dasar\r\n"
        b'7.0,Aman,Asuransi Jiwa,"Satu, Dua",1500000\r\n'
    )
    (tmp_path / "investment_return.csv").write_text(
        "return_id,investment_id,return_date,previous_nav,current_nav,return_percentage\n"
        "R1,I1,2025-04-01,1000.0,1015.0,1.5\n"
    )
    (tmp_path / "customer_service.csv").write_text(
        ",".join(list(SERVICE_INTERACTIONS.columns)[:-1])
        + "\nS1,1,2,,2025-04-01 09:30:00,,,,,5,,2025-04-02 10:00:00.250000,4.0,True\n"
    )
    csv_store = CsvFolder(str(tmp_path), line_ending=None)
    sources = Sources(spark, (OperationalSnapshot(csv_store, TODAY),))
    assert [tuple(row) for row in sources.read("products").collect()] == [
        (7, "Aman", "Asuransi Jiwa", "Satu, Dua", Decimal(1_500_000), TODAY)
    ]
    assert values(sources.read("investment_returns"), "return_percentage") == [
        Decimal("1.5")
    ]
    (interaction,) = records(sources.read("service_interactions"))
    assert interaction["interaction_date"] == datetime(2025, 4, 1, 9, 30)
    assert interaction["resolution_time"] == datetime(2025, 4, 2, 10, 0, 0, 250_000)
    assert (interaction["satisfaction_rating"], interaction["follow_up_required"]) == (
        4,
        True,
    )


def reference_parse_line(line: str) -> list | None:
    """Parse a backup CSV line character by character; return its values, or None if malformed."""
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    dtypes = list(SALES_ACTIVITIES.columns.values())[:-1]
    try:
        parsed = [
            parse_field(field, dtype)
            for field, dtype in zip(fields, dtypes, strict=True)
        ]
    except (ValueError, KeyError):
        return None
    return parsed if parsed[0] else None


def parse_field(field: str, dtype: str):
    text = field[1:-1].replace('""', '"') if '"' in field else field
    if '"' in field and field != '"' + text.replace('"', '""') + '"':
        raise ValueError(field)
    if dtype == "string" or not text:
        return text or None
    if dtype == "boolean":
        return {"True": True, "False": False}[text]
    if dtype == "date" and date.fromisoformat(text).isoformat() == text:
        return date.fromisoformat(text)
    limit = {"int": 2**31, "bigint": 2**63}[dtype]
    if re.fullmatch(r"-?[0-9]+(\.0)?", text) and -limit <= Decimal(text) < limit:
        return int(Decimal(text))
    raise ValueError(field)
