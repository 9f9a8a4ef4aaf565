"""Test the nightly refresh: stored tables, exports and failure handling."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from coverhouse.jobs.dashboards import get_latest_exports
from coverhouse.jobs.dimensions import AUDIT_COLUMNS
from coverhouse.jobs.refreshes import (
    reconcile_facts_with_sources,
    refresh_incrementally,
    refresh_warehouse,
    count_rows_per_batch,
)
from coverhouse.plain_sql import load_statement
from coverhouse.plans import dashboards
from coverhouse.plans.audit import AUDIT, write_audit
from coverhouse.plans.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    EMPLOYEE,
    PRODUCT,
    PROGRAM,
    all_versions,
    get_current_versions,
)
from coverhouse.plans.facts import (
    CLAIM,
    FACTS,
    INVESTMENT,
    accepted_rows,
    load_fact,
    rejected_rows,
)
from coverhouse.plans.refresh import (
    STAR_SCHEMA,
    initialize,
    refresh,
    star_schema_tables,
)
from coverhouse.quality.completeness import NIGHTLY_NAMES
from coverhouse.quality.star_schema import constraint_report, quarantine
from coverhouse.sources.catalog import MissingSourceError, Sources, open_sources
from coverhouse.sources.stores import DataFrameStore
from coverhouse.storage.table import Table, Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_tables_equal,
    get_file_mtimes,
    run_sql,
    values,
)
from tests.made_up import APRIL, TODAY


def by_name(table):
    return table.name


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@pytest.fixture(scope="module")
def loaded(spark, delivered, tmp_path_factory) -> Warehouse:
    """Return a warehouse populated by two nightly runs."""
    base_dir = tmp_path_factory.mktemp("nightly")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    for run_date in (APRIL, TODAY):
        sources = open_sources(spark, delivered).delivered(through=run_date)
        refresh(sources, warehouse, str(base_dir / "exports"), run_date)
    return warehouse


@pytest.mark.parametrize(
    "dimension", [CUSTOMER, PRODUCT, EMPLOYEE, PROGRAM], ids=by_name
)
def test_stored_dimensions_match_reference_sql(loaded, delivered, dimension):
    stored_df = all_versions(loaded, dimension).drop(*AUDIT_COLUMNS)
    assert_matches_sql(stored_df, f"load_{dimension.name}", delivered)


@pytest.mark.parametrize("fact", FACTS, ids=by_name)
def test_stored_facts_reference_current_dimension_versions(loaded, delivered, fact):
    stored_df = accepted_rows(loaded, fact).select(*fact.columns, "batch_id")
    assert_matches_sql(stored_df, f"load_{fact.name}", delivered)
    for dimension in fact.dimensions:
        key_cols = (dimension.business_key, dimension.key)
        current_keys = {
            (None, None),
            *values(get_current_versions(loaded, dimension), *key_cols),
        }
        assert set(values(stored_df, *key_cols)) <= current_keys


@pytest.mark.parametrize("dashboard", dashboards.DASHBOARDS.values(), ids=by_name)
def test_dashboard_metrics_match_reference_sql_and_are_exported(
    loaded, delivered, dashboard
):
    metrics_df = dashboard.compute(loaded, TODAY)
    assert_matches_sql(metrics_df, f"dashboard_{dashboard.name}", delivered)
    export_dir = Path(loaded.root).with_name("exports")
    header, *rows = read_csv(export_dir / f"{dashboard.name}_metrics_20250709.csv")
    assert (header, len(rows)) == (metrics_df.columns, metrics_df.count())
    assert (export_dir / f"{dashboard.name}_metrics_20250401.csv").is_file()


def test_each_run_writes_audit_partition(loaded, delivered):
    audit = loaded.table(AUDIT)
    assert audit.partitions() == ["2025-04-01", "2025-07-09"]
    assert_matches_sql(audit.read([TODAY]).drop("run_date"), "load_audit", delivered)


def test_batch_row_counts_sum_to_table_row_counts(loaded):
    batch_totals_df = (
        count_rows_per_batch(loaded).groupBy("table_name").sum("row_count")
    )
    table_counts = {name: df.count() for name, df in star_schema_tables(loaded).items()}
    assert dict(batch_totals_df.collect()) | {"dim_time": 4018} == table_counts


def test_incremental_refresh_matches_full_refresh(spark, awkward, warehouse, tmp_path):
    report_df = refresh_incrementally(spark, awkward, str(tmp_path))
    assert report_df.count() == 51
    last_run_df = report_df.filter(col("run_date") == TODAY)
    totals_df = last_run_df.select(
        "output_name", "row_count", "current_rows", "control_total"
    )
    assert_matches_sql(totals_df, "refresh_warehouse", awkward)
    assert_matches_sql(quarantine(warehouse), "list_rejected_records", awkward)
    for fact in FACTS:
        expected = run_sql(load_statement(f"load_{fact.name}"), awkward)
        cols = [
            name
            for name in expected.column_names
            if name not in ("batch_id", "snapshot_date")
        ]
        assert_tables_equal(
            accepted_rows(warehouse, fact).select(cols), expected.select(cols)
        )
        assert values(
            last_run_df.filter(f"output_name = '{fact.name}'"),
            "customers",
            "rejected_rows",
        ) == [
            (
                len(expected["customer_id"].unique()),
                rejected_rows(warehouse, fact).count(),
            )
        ]
    for name, dashboard in dashboards.DASHBOARDS.items():
        assert_matches_sql(
            dashboard.compute(warehouse, TODAY), f"dashboard_{name}", awkward
        )

    upserted_tables = [
        warehouse.table(fact.layout) for fact in FACTS if fact.holds_events
    ]
    versions = [table.version() for table in upserted_tables]
    assert_tables_equal(refresh_incrementally(spark, awkward, str(tmp_path)), report_df)
    assert [table.version() for table in upserted_tables] == versions


def test_incremental_refresh_continues_from_full_refresh(
    spark, tables, warehouse, tmp_path
):
    for day, department in ((APRIL, "Sales"), (TODAY, "Finance")):
        base_row = {
            "customer_id": 1,
            "employee_id": 1,
            "product_id": 1,
            "extract_date": day,
        }
        base_row |= {"policy_id": "P", "investment_id": "I"}
        source_dir = tables(
            **dict.fromkeys(["policyholders", "products", "policies"], [base_row]),
            employees=[dict(base_row, department=department)],
            sales_activities=[
                dict(base_row, activity_id=department, activity_date=APRIL)
            ],
            investments=[dict(base_row, investment_date=APRIL)],
            investment_returns=[
                dict(
                    base_row, return_id=str(day), return_date=day, return_percentage=100
                )
            ],
        )
        sources = open_sources(spark, source_dir)
        refresh(
            sources,
            warehouse,
            str(tmp_path),
            day,
            dashboards=[],
            incremental=day == TODAY,
        )
    assert values(accepted_rows(warehouse, INVESTMENT), "return_percentage") == [300]
    sales_df = dashboards.SALES.compute(warehouse, TODAY)
    assert values(sales_df, "department", "total_activities") == [("Finance", 2)]


def test_reconciliation_reports_differences_without_writing(
    spark, tables, one_policy, tmp_path
):
    def make_sources(**claims):
        defaults = {"policy_id": "P", "claim_date": APRIL}
        source_dir = tables(
            policyholders=[{"customer_id": 1}],
            policies=[{"policy_id": "P", "customer_id": 1}],
            claims=[
                {"claim_id": key, **defaults, **fields}
                for key, fields in claims.items()
            ],
        )
        return open_sources(spark, source_dir)

    orphan = {"policy_id": "unknown"}
    paid = {"status": "Paid"}
    load_fact(
        one_policy, make_sources(A={}, B={}, C={}, D=orphan, E=orphan), CLAIM, APRIL
    )
    mtimes_before = get_file_mtimes(one_policy.root)
    current_sources = make_sources(A={}, B=paid, C=orphan, D={}, E=orphan)
    diff_df = reconcile_facts_with_sources(spark, current_sources, str(tmp_path))
    assert values(
        diff_df, "fact_name", "record_id", "difference", "changed_columns"
    ) == [
        ("claim", "B", "changed", "status,paid_flag"),
        ("claim", "C", "surplus", None),
        ("claim", "D", "missing", None),
    ]
    assert get_file_mtimes(one_policy.root) == mtimes_before


def test_current_rows_is_zero_for_empty_dimensions_and_null_for_other_outputs(
    spark, tables
):
    counts_df = refresh_warehouse(spark, tables()).filter("current_rows IS NOT NULL")
    assert values(counts_df, "output_name", "current_rows") == sorted(
        (d.name, 0) for d in DIMENSIONS
    )


def test_source_validation_lists_all_missing_and_empty_tables(
    spark, awkward, tmp_path, warehouse
):
    all_sources = open_sources(spark, awkward)
    dfs = {name: all_sources.read(name) for name in NIGHTLY_NAMES if name != "products"}
    sources = Sources(
        spark, (DataFrameStore(dfs | {"claims": dfs["claims"].limit(0)}),)
    )
    with pytest.raises(
        MissingSourceError, match="empty source tables: claims, products$"
    ):
        refresh(sources, warehouse, warehouse.root, TODAY, require_rows=True)
    assert not Path(warehouse.root).exists()


def test_export_supports_source_system_headers(spark, loaded, tmp_path):
    dashboards.export(
        loaded, str(tmp_path), TODAY, dashboards=["sales"], native_headers=True
    )
    headers = dict(
        values(get_latest_exports(spark, str(tmp_path)), "dashboard", "header_line")
    )
    assert (
        "department,jabatan,nama_product,jenis_product,total_activities"
        in headers["sales"]
    )
    assert headers["claims"] is None


def test_audit_of_rejected_reload_excludes_earlier_same_day_rows(
    spark, tables, one_policy
):
    for claim_id, policy_id in (("A", "P"), ("B", "unknown")):
        source_dir = tables(
            claims=[{"claim_id": claim_id, "policy_id": policy_id, "claim_date": APRIL}]
        )
        load_fact(one_policy, open_sources(spark, source_dir), CLAIM, TODAY)
    write_audit(one_policy, TODAY, [CLAIM])
    assert set(values(one_policy.table(AUDIT).read(), "rows_in", "rows_kept")) == {
        (1, 0)
    }


def test_loaded_warehouse_has_no_constraint_violations(loaded):
    report = values(
        constraint_report(loaded), "constraint_type", "checked", "violations"
    )
    assert all(checked > 0 and violations == 0 for _, checked, violations in report)
    assert (
        sum(constraint_type == "foreign_key" for constraint_type, _, _ in report) == 23
    )


def test_export_overwrites_csv_with_sorted_rows_without_modifying_warehouse(
    loaded, tmp_path
):
    def export_and_read_months(**options):
        paths = dashboards.export(
            loaded, str(tmp_path), TODAY, dashboards=["claims"], **options
        )
        return list(
            dict.fromkeys(f"{row[0]} {row[1]}" for row in read_csv(paths["claims"])[1:])
        )

    mtimes_before = get_file_mtimes(loaded.root)
    assert export_and_read_months()[:3] == ["2024 August", "2024 December", "2024 July"]
    assert export_and_read_months(months_lookback=2, calendar_order=True)[:2] == [
        "2025 May",
        "2025 June",
    ]
    assert [path.name for path in tmp_path.glob("*.csv")] == [
        "claims_metrics_20250709.csv"
    ]
    assert get_file_mtimes(loaded.root) == mtimes_before


def test_csv_writes_nulls_last_as_empty_fields_and_always_has_header(spark, tmp_path):
    metrics_df = spark.sql(
        "VALUES (NULL, 1), (20, NULL), (-10, 3) AS t(age_group, customer_count)"
    )
    header = "age_group,customer_count\n"
    for df, expected in (
        (metrics_df, f"{header}-10,3\n20,\n,1\n"),
        (metrics_df.filter("false"), header),
    ):
        path = dashboards.write_dashboard_csv(
            df, dashboards.CUSTOMERS, str(tmp_path), TODAY
        )
        assert Path(path).read_text() == expected


def test_dashboard_prunes_partitions_before_lookback_window(loaded):
    paths = dashboards.CLAIMS.compute(loaded, TODAY).inputFiles()
    assert (
        min(Path(path).parent.name for path in paths if "fact_" in path)
        == "event_month=202407"
    )


def test_initialize_creates_only_missing_tables(loaded, warehouse):
    warehouse.table(CLAIM.layout).create()
    assert initialize(warehouse, TODAY) == [
        t.name for t in STAR_SCHEMA if t.name != CLAIM.name
    ]
    mtimes_before = get_file_mtimes(loaded.root)
    assert initialize(loaded, TODAY) == []
    assert get_file_mtimes(loaded.root) == mtimes_before


@pytest.mark.parametrize(
    ("options", "error"),
    [
        ({"run_mode": "weekly"}, ValueError),
        ({"dashboards": ["weather"]}, ValueError),
        ({"skip_init": True}, FileNotFoundError),
    ],
)
def test_invalid_options_fail_before_any_write(
    spark, tables, warehouse, options, error
):
    with pytest.raises(error):
        refresh(
            open_sources(spark, tables()), warehouse, warehouse.root, TODAY, **options
        )
    assert not Path(warehouse.root).exists()


def test_backdated_run_fails_without_modifying_warehouse(spark, delivered, loaded):
    mtimes_before = get_file_mtimes(loaded.root)
    with pytest.raises(ValueError, match="loaded for 2025-07-09"):
        refresh(
            open_sources(spark, delivered).delivered(through=APRIL),
            loaded,
            loaded.root,
            APRIL,
        )
    assert get_file_mtimes(loaded.root) == mtimes_before


def test_missing_source_fails_before_any_write(spark, tmp_path, warehouse):
    with pytest.raises(MissingSourceError, match="claims"):
        refresh(open_sources(spark, tmp_path), warehouse, warehouse.root, TODAY)
    assert not Path(warehouse.root).exists()


def test_rerun_recovers_from_failure_before_fact_commit(
    spark, tables, warehouse, tmp_path, monkeypatch
):
    source_dir = tables(
        policyholders=[{"customer_id": 1}],
        policies=[{"policy_id": "P", "customer_id": 1}],
        claims=[{"claim_id": "C", "policy_id": "P", "claim_date": APRIL}],
    )
    refresh_args = (
        open_sources(spark, source_dir),
        warehouse,
        str(tmp_path / "exports"),
        TODAY,
    )
    original_write = Table.write

    def write_then_fail(table, *args):
        write_result = original_write(table, *args)
        if table.layout.name == CLAIM.name:
            raise ConnectionError("the cluster is gone")
        return write_result

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "write", write_then_fail)
        refresh(*refresh_args)
    assert accepted_rows(warehouse, CLAIM).isEmpty()
    assert not (tmp_path / "exports").exists()

    versions = [warehouse.table(dimension.layout).version() for dimension in DIMENSIONS]
    paths = refresh(*refresh_args)
    assert [
        warehouse.table(dimension.layout).version() for dimension in DIMENSIONS
    ] == versions
    assert values(accepted_rows(warehouse, CLAIM), "claim_id") == ["C"]
    assert [Path(path).is_file() for path in paths.values()] == [True] * 6


def test_empty_or_fully_rejected_input_preserves_existing_fact_rows(
    spark, tables, one_policy
):
    def reload_claims(*claims):
        load_fact(
            one_policy, open_sources(spark, tables(claims=list(claims))), CLAIM, TODAY
        )
        rejected = values(rejected_rows(one_policy, CLAIM), "claim_id", "reject_reason")
        return values(accepted_rows(one_policy, CLAIM), "claim_id"), rejected

    orphan_row = {"claim_id": "B", "policy_id": "unknown"}
    invalid_date_row = {
        "claim_id": "C",
        "policy_id": "P",
        "claim_date": date(1900, 1, 1),
    }
    assert reload_claims({"claim_id": "A", "policy_id": "P", "claim_date": APRIL}) == (
        ["A"],
        [],
    )
    assert reload_claims(orphan_row, invalid_date_row) == (
        ["A"],
        [("B", "policy"), ("C", "date")],
    )
    assert reload_claims() == (["A"], [])
    assert reload_claims({"claim_id": "D", "policy_id": "P", "claim_date": TODAY}) == (
        ["D"],
        [],
    )


def test_constraint_report_detects_injected_violations(spark, tables, one_policy):
    source_dir = tables(
        claims=[{"claim_id": "A", "policy_id": "P", "claim_date": APRIL}]
    )
    load_fact(one_policy, open_sources(spark, source_dir), CLAIM, TODAY)
    facts = one_policy.table(CLAIM.layout)
    customers = one_policy.table(CUSTOMER.layout)
    facts.append(
        facts.read().withColumns({"policy_key": lit(-1), "customer_key": lit(None)})
    )
    customers.append(customers.read().withColumn("customer_key", lit(-1)))
    violations_df = constraint_report(one_policy).filter("violations > 0")
    assert values(
        violations_df, "table_name", "constraint_type", "column_name", "violations"
    ) == [
        ("dim_customer", "one_current", "customer_id", 1),
        ("fact_claim", "foreign_key", "policy_key", 1),
        ("fact_claim", "not_null", "customer_key", 1),
        ("fact_claim", "unique", "claim_key", 1),
    ]
