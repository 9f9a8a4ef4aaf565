"""Test that loads avoid shuffling, comparing or rewriting data known to be unaffected."""

from hashlib import md5

import pytest

from coverhouse.operators import screens
from coverhouse.operators.history import ChangeTracking, build_scd2_versions
from coverhouse.operators.merges import compute_key_ranges
from coverhouse.operators.records import row_hash
from coverhouse.plans import dimensions
from coverhouse.plans.facts import (
    CLAIM,
    INVESTMENT,
    REGISTRATION,
    SALES_ACTIVITY,
    accepted_rows,
    read_fact_with_rejects,
    load_fact,
)
from coverhouse.plans.incremental import upsert_fact
from coverhouse.plans.lineage import DELIVERIES, begin_run
from coverhouse.plans.received import accumulate_sources
from coverhouse.plans.refresh import refresh
from coverhouse.quality.reconciliation import DIFFERENCES, reconcile
from coverhouse.sources.catalog import open_sources
from coverhouse.storage.table import Table
from tests.compare import values
from tests.made_up import APRIL, JANUARY, TODAY


@pytest.fixture(params=["roomy", "full"])
def bitmap(request, monkeypatch) -> str:
    """Run with the default bitmap and a one-word bitmap that mimics saturation on a huge table."""
    if request.param == "full":
        monkeypatch.setattr(screens, "_WORDS", 1)
    return request.param


@pytest.fixture
def rows_through(configure):
    """Execute a DataFrame and count the rows output by plan nodes with a given name and column."""

    def count_output_rows(df, node_name: str, column: str) -> int:
        def sum_metrics(node) -> int:
            children = node.children()
            count = sum(sum_metrics(children.apply(i)) for i in range(children.size()))
            if node.nodeName() == node_name and column in list(
                node.schema().fieldNames()
            ):
                metric = (
                    "shuffleRecordsWritten"
                    if node_name == "Exchange"
                    else "numOutputRows"
                )
                count += node.metrics().apply(metric).value()
            return count

        configure({"spark.sql.adaptive.enabled": "false"})
        df.collect()
        configure({"spark.sql.adaptive.enabled": "true"})
        return sum_metrics(df._jdf.queryExecution().executedPlan())

    return count_output_rows


@pytest.fixture
def shuffled_for(rows_through, monkeypatch):
    """Record, for each write to a table, the number of shuffled rows containing a given column."""

    def track_shuffles(table_name: str, column: str) -> list[int]:
        shuffle_counts, original_write = [], Table.write

        def spy_write(table, df, watch=None):
            def record_shuffle_count(output_df):
                shuffle_counts.append(
                    rows_through(output_df.select("*"), "Exchange", column)
                )
                return watch(output_df) if watch else output_df

            return original_write(
                table,
                df,
                record_shuffle_count if table.layout.name == table_name else watch,
            )

        monkeypatch.setattr(Table, "write", spy_write)
        return shuffle_counts

    return track_shuffles


@pytest.fixture
def sales(spark, tables, warehouse):
    """Return sources with 1,000 sales activities, 50 duplicated, after loading their dimensions."""
    base_row = dict(customer_id=1, employee_id=1, product_id=1, activity_date=APRIL)
    rows = [dict(base_row, activity_id=f"A{n:03d}") for n in range(1_000)]
    source_dir = tables(
        **dict.fromkeys(["policyholders", "employees", "products"], [base_row]),
        sales_activities=rows + [dict(row, extract_date=APRIL) for row in rows[:50]],
    )
    sources = open_sources(spark, source_dir)
    dimensions.load_dimensions(warehouse, sources, SALES_ACTIVITY.dimensions, TODAY)
    return sources


def test_restart_skips_published_facts_unless_sources_changed(
    spark, tables, warehouse, tmp_path, monkeypatch
):
    def run_refresh(amount):
        base_row = dict(customer_id=1, policy_id="P")
        source_dir = tables(
            policyholders=[base_row],
            policies=[base_row],
            claims=[dict(base_row, claim_id="C", claim_date=APRIL)],
            investments=[
                dict(base_row, investment_id="I", investment_date=APRIL, amount=amount)
            ],
        )
        refresh(
            open_sources(spark, source_dir),
            warehouse,
            str(tmp_path),
            TODAY,
            dashboards=[],
        )

    def fail_on_claim_write(table, *args):
        if table.layout.name == CLAIM.name:
            raise ConnectionError("the cluster is gone")
        return original_write(table, *args)

    original_write = Table.write
    investment_table = warehouse.table(INVESTMENT.layout)
    for amount in (1, 2):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Table, "write", fail_on_claim_write)
            run_refresh(amount)
        assert values(investment_table.read(), "amount") == [amount]
    published_version = investment_table.version()
    run_refresh(2)
    assert investment_table.version() == published_version
    assert values(accepted_rows(warehouse, CLAIM), "claim_id") == ["C"]


def test_backfill_rebuilds_history_only_for_ids_changed_by_late_extract(
    spark, tables, warehouse, monkeypatch, bitmap
):
    rows = [
        dict(
            customer_id=n,
            extract_date=day,
            address="B" if n < 50 and day == APRIL else "A",
        )
        for n in range(500)
        for day in (JANUARY, APRIL, TODAY)
    ]
    sources = open_sources(spark, tables(policyholders=rows))
    customer_dim = dimensions.CUSTOMER
    dimensions.load_dimensions(
        warehouse, sources.without_extracts_of(APRIL), [customer_dim]
    )
    rebuilt_ids = set()
    original_insert = dimensions.insert_sightings

    def spy_insert(versions_df, observations_df, *args):
        rebuilt_ids.update(values(observations_df, "customer_id"))
        return original_insert(versions_df, observations_df, *args)

    monkeypatch.setattr(dimensions, "insert_sightings", spy_insert)
    dimensions.backfill_extract(
        warehouse, customer_dim, sources.read("policyholders"), APRIL
    )
    assert rebuilt_ids == set(range(50))
    history = values(
        dimensions.all_versions(warehouse, customer_dim), "customer_id", "address"
    )
    assert history == [
        (n, address) for n in range(500) for address in ("AAB" if n < 50 else "A")
    ]


def test_scd2_filters_unchanged_keys_before_window_functions(spark, rows_through):
    current_df = spark.range(1_000).selectExpr(
        "id", "string(NULL) AS town", "'open' AS status"
    )
    extract_df = spark.range(1_001).selectExpr(
        "id",
        "IF(id = 1, 'B', NULL) AS town",
        "IF(id = 2, NULL, 'open') AS status",
        f"DATE '{TODAY}' AS extract_date",
    )
    versions_df = build_scd2_versions(
        extract_df, ChangeTracking("id", ("town",), ("status",)), current_df
    )
    assert rows_through(versions_df, "Generate", "town") == 5
    assert values(versions_df, "id", "status", "valid_from", "valid_to") == [
        (1, "open", TODAY, None),
        (1, "open", None, TODAY),
        (2, None, None, None),
        (1_000, "open", TODAY, None),
    ]


def test_compute_key_ranges_groups_large_batch_once(spark, rows_through, monkeypatch):
    keys_df = spark.range(20_000).selectExpr("printf('ID%07d', id * 7 % 20000) AS id")
    exploded_counts = []

    def spy_take(df, num):
        exploded_counts.append(rows_through(df.limit(num), "Generate", "ignored"))
        return df.limit(num).collect()

    monkeypatch.setattr(type(keys_df), "take", spy_take)
    expected_ranges = [
        (f"ID{n:07d}", f"ID{n + 999:07d}") for n in range(0, 20_000, 1_000)
    ]
    assert compute_key_ranges(keys_df, "id") == expected_ranges
    assert 0 < sum(exploded_counts) < 1_000


def test_upsert_deduplicates_and_keeps_latest_extract_date(spark, tables, one_policy):
    for activity_id in "AB":
        duplicates = [
            dict(activity_id=activity_id, extract_date=day)
            for day in (APRIL, TODAY, JANUARY)
        ]
        batch_sources = open_sources(spark, tables(sales_activities=duplicates))
        upsert_fact(one_policy, batch_sources, SALES_ACTIVITY, TODAY)
    actual = values(
        read_fact_with_rejects(one_policy, SALES_ACTIVITY),
        "activity_id",
        "extract_date",
    )
    assert actual == [("A", TODAY), ("B", TODAY)]


def test_reload_groups_only_duplicate_ids_and_does_not_shuffle_hash_keys(
    warehouse, sales, shuffled_for, bitmap
):
    fact = SALES_ACTIVITY
    row_shuffle_counts = shuffled_for(fact.name, "status")
    key_shuffle_counts = shuffled_for(fact.name, fact.key)
    load_fact(warehouse, sales, fact, TODAY)
    assert key_shuffle_counts == [0]
    assert row_shuffle_counts == [1_050] or bitmap == "full"
    columns = ("activity_id", "extract_date", "activity_key = unhex(md5(activity_id))")
    actual = values(accepted_rows(warehouse, fact), *columns)
    assert actual == [(f"A{n:03d}", TODAY, True) for n in range(1_000)]


def test_earlier_extract_batches_are_rewritten_only_on_correction(
    spark, tables, warehouse
):
    def ingest_policies(**premiums):
        rows = [
            dict(policy_id=policy_id, premium=premium)
            for policy_id, premium in premiums.items()
        ]
        batch_sources = open_sources(spark, tables(policies=rows))
        return accumulate_sources(warehouse, batch_sources, REGISTRATION, TODAY).read(
            "policies"
        )

    initial_files = set(ingest_policies(A=1, B=2).inputFiles())
    assert initial_files < set(ingest_policies(C=3).inputFiles())
    assert values(ingest_policies(A=4), "policy_id", "premium") == [
        ("A", 4),
        ("B", 2),
        ("C", 3),
    ]


def test_delivery_stats_are_exact_and_compare_only_duplicate_ids(
    spark, tables, warehouse, shuffled_for, bitmap
):
    rows = [dict(customer_id=n) for n in [*range(1_000), *range(50), None, None]]
    rows += [dict(customer_id=n, address="B") for n in (7, 999, None)]
    sources = open_sources(spark, tables(policyholders=rows))
    shuffle_counts = shuffled_for(DELIVERIES.name, "extract_date")
    begin_run(warehouse, sources, [dimensions.CUSTOMER], TODAY)
    assert shuffle_counts[0] < 250 or bitmap == "full"
    source_df = sources.read("policyholders")
    hash_sum = sum(
        {value for (value,) in source_df.select(row_hash(source_df.columns)).collect()}
    )
    actual = values(
        warehouse.table(DELIVERIES).read(), "rows_received", "records", "fingerprint"
    )
    assert actual == [(1_055, 1_000, md5(str(hash_sum).encode()).hexdigest())]


def test_reconciliation_groups_only_duplicate_ids(
    warehouse, sales, shuffled_for, tmp_path
):
    shuffle_counts = shuffled_for(DIFFERENCES.name, "follow_up_date")
    differences_df = reconcile(warehouse, sales, TODAY, str(tmp_path / "checks"))
    assert shuffle_counts == [50]
    expected = [(f"A{n:03d}", "missing") for n in range(1_000)]
    assert values(differences_df, "record_id", "difference") == expected
