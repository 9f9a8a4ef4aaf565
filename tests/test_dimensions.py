from dataclasses import replace
from datetime import date

import pytest

from coverhouse.jobs import dimensions as jobs
from coverhouse.jobs.facts import load_fact_customer_service
from coverhouse.plans.calendar import CALENDAR, extend_calendar
from coverhouse.plans.dimensions import (
    CUSTOMER,
    POLICY,
    PRODUCT,
    all_versions,
    backfill_extract,
    get_current_versions,
    load_dimension,
    load_dimensions,
    merge_extracts,
    get_deferred_counts_by_date,
    get_versions_as_of,
)
from coverhouse.quality.integrity import find_scd_violations
from coverhouse.sources.catalog import open_sources
from tests.compare import (
    assert_matches_sql,
    assert_tables_equal,
    get_file_mtimes,
    records,
    values,
)
from tests.made_up import APRIL, EXTRACT_DATES, JANUARY, OCTOBER, TODAY


@pytest.fixture
def load_customers(spark, warehouse, tables):
    def load(*rows):
        load_dimension(
            warehouse, open_sources(spark, tables(policyholders=list(rows))), CUSTOMER
        )
        return all_versions(warehouse, CUSTOMER)

    return load


def living_at(address, day, **more):
    return {"customer_id": 1, "address": address, "extract_date": day, **more}


def assert_keys_increase_over_time(versions_df, key_column):
    keys = [key for _, key in values(versions_df, "valid_from", key_column)]
    assert keys == sorted(set(keys))
    assert keys[0] > 0


def test_incremental_loads_match_full_load_and_preserve_history(
    spark, awkward, tmp_path
):
    sources = open_sources(spark, awkward)
    previous_by_key = {}
    for day in EXTRACT_DATES:
        history_df = jobs.load_dim_policy(
            spark, sources.delivered(through=day), str(tmp_path)
        )
        rows_by_key = {row["policy_key"]: row for row in records(history_df)}
        for key, old in previous_by_key.items():
            immutable_cols = (
                ("policy_id", "valid_from", "batch_id") if old["is_current"] else old
            )
            assert all(
                rows_by_key[key][column] == old[column] for column in immutable_cols
            )
        previous_by_key = rows_by_key
    assert_matches_sql(history_df, "load_dim_policy", awkward)
    assert_keys_increase_over_time(history_df, "policy_key")


def test_incremental_expiry_of_missing_policies_matches_full_load(
    spark, awkward, tmp_path
):
    for day in (OCTOBER, APRIL, TODAY, TODAY):
        sources = open_sources(spark, awkward).delivered(through=day)
        history_df = jobs.expire_missing_policies(spark, sources, str(tmp_path))
    assert_matches_sql(history_df, "expire_missing_policies", awkward)


def test_surrogate_keys_do_not_depend_on_partitioning(spark, awkward, configure):
    first_df = jobs.load_dim_customer(spark, awkward)
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_tables_equal(jobs.load_dim_customer(spark, awkward), first_df)
    assert_keys_increase_over_time(first_df, "customer_key")
    assert all(
        values(find_scd_violations(first_df, "customer_id", "customer_key"), "is_clean")
    )


def test_empty_or_replayed_latest_extract_writes_nothing(load_customers, warehouse):
    load_customers(living_at("A", OCTOBER), living_at("B", JANUARY))
    mtimes_before = get_file_mtimes(warehouse.root)
    load_customers()
    load_customers(living_at("B", JANUARY))
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_null_transition_creates_version_but_blank_referral_does_not(load_customers):
    load_customers(living_at(None, OCTOBER, referral_code=""))
    load_customers(living_at(None, JANUARY))
    history_df = load_customers(living_at("A", APRIL), living_at(None, TODAY))
    assert values(history_df, "valid_from", "valid_to", "address", "referral_code") == [
        (OCTOBER, APRIL, None, ""),
        (APRIL, TODAY, "A", None),
        (TODAY, None, None, None),
    ]


def test_changes_to_or_from_null_can_be_ignored(spark, warehouse, tables):
    dimension = replace(
        CUSTOMER, tracking=replace(CUSTOMER.tracking, ignore_nulls=True)
    )
    rows = list(map(living_at, ["A", None, "B", None], EXTRACT_DATES))
    load_dimension(
        warehouse, open_sources(spark, tables(policyholders=rows)), dimension
    )
    history = values(
        all_versions(warehouse, dimension), "address", "valid_from", "valid_to"
    )
    assert history == [("A", OCTOBER, APRIL), ("B", APRIL, None)]


def test_expiring_version_sets_updated_at_and_preserves_expired_files(
    load_customers, warehouse
):
    load_customers(living_at("A", OCTOBER), living_at("B", JANUARY))
    expired_files = warehouse.table(CUSTOMER.layout).read([False]).inputFiles()
    history_df = load_customers(living_at("C", APRIL))
    assert set(expired_files) < set(history_df.inputFiles())
    assert values(history_df, "address", "date(created_at)", "date(updated_at)") == [
        ("A", JANUARY, JANUARY),
        ("B", JANUARY, APRIL),
        ("C", APRIL, APRIL),
    ]


def test_corrected_extract_expires_original_version_on_same_day(
    load_customers, warehouse
):
    load_customers(living_at("typo", TODAY))
    history_df = load_customers(living_at("right", TODAY))
    assert values(history_df, "customer_key", "address", "valid_to")[0][1:] == (
        "typo",
        TODAY,
    )
    assert values(get_versions_as_of(warehouse, CUSTOMER, TODAY), "address") == [
        "right"
    ]


def test_conflicting_rows_in_extract_fail_load_and_leave_table_unchanged(
    load_customers,
):
    before_df = load_customers(living_at("A", OCTOBER))
    with pytest.raises(Exception, match="different rows for customer_id 1"):
        load_customers(living_at("A", TODAY), living_at("B", TODAY))
    with pytest.raises(Exception, match="different rows for customer_id 1"):
        load_customers(living_at("B", TODAY), living_at("A", TODAY))
    assert_tables_equal(load_customers(), before_df)


def test_merge_rejects_extract_older_than_history(load_customers, warehouse):
    history_df = load_customers(living_at("A", TODAY))
    with pytest.raises(ValueError, match="too old"):
        merge_extracts(warehouse, CUSTOMER, history_df, [APRIL])


@pytest.mark.parametrize("close_missing", [False, True])
def test_remainder_of_partial_extract_is_merged_alongside_newer_extract(
    spark, tables, warehouse, close_missing
):
    for delivery in ([(1, APRIL)], [(2, APRIL), (3, APRIL), (1, TODAY), (3, TODAY)]):
        rows = [
            {"customer_id": customer_id, "extract_date": day}
            for customer_id, day in delivery
        ]
        sources = open_sources(spark, tables(policyholders=rows))
        load_dimension(warehouse, sources, CUSTOMER, close_missing)
    assert values(
        all_versions(warehouse, CUSTOMER), "customer_id", "valid_from", "valid_to"
    ) == [
        (1, APRIL, None),
        (2, APRIL, TODAY if close_missing else None),
        (3, APRIL, None),
    ]


def test_only_unmerged_rows_of_older_extracts_are_deferred(
    load_customers, warehouse, caplog
):
    merged = [living_at("A", OCTOBER), living_at("B", TODAY)]
    late = [
        living_at("A", JANUARY),
        living_at("C", APRIL),
        living_at("D", OCTOBER, customer_id=2),
    ]
    before_df = load_customers(*merged)
    assert_tables_equal(load_customers(*merged, *late), before_df)
    assert values(warehouse.table(CUSTOMER.overtaken).read(), "address") == ["C", "D"]
    assert "policyholders_overtaken" in caplog.text


@pytest.mark.parametrize(
    "late",
    [
        living_at("A", APRIL, customer_id=2),
        living_at("corrected", APRIL),
        living_at(None, APRIL, customer_name="A"),
    ],
    ids=["another customer", "a correction", "a value in another column"],
)
def test_late_delivery_with_same_row_count_is_deferred(
    load_customers, warehouse, caplog, late
):
    before_df = load_customers(living_at("A", APRIL), living_at("A", TODAY))
    assert_tables_equal(load_customers(late), before_df)
    deferred_df = warehouse.table(CUSTOMER.overtaken).read()
    assert values(deferred_df, "customer_id", "address") == [
        (late["customer_id"], late["address"])
    ]
    assert "policyholders_overtaken" in caplog.text


def test_backfill_removes_only_merged_rows_from_deferred_table(
    load_customers, warehouse
):
    load_customers(living_at("A", TODAY))
    load_customers(
        *[living_at("B", APRIL, customer_id=customer_id) for customer_id in (2, 3)]
    )
    deferred_table = warehouse.table(CUSTOMER.overtaken)
    backfill_extract(
        warehouse, CUSTOMER, deferred_table.read().filter("customer_id = 2"), APRIL
    )
    assert values(deferred_table.read(), "customer_id") == [3]
    assert get_deferred_counts_by_date(warehouse, CUSTOMER) == {APRIL: 1}
    backfill_extract(warehouse, CUSTOMER, deferred_table.read(), APRIL)
    assert deferred_table.read().isEmpty() and not get_deferred_counts_by_date(
        warehouse, CUSTOMER
    )


def test_processed_delivery_is_not_merged_again(load_customers, monkeypatch):
    rows = [
        living_at("A", APRIL),
        living_at("B", TODAY),
        living_at("C", TODAY, customer_id=2),
    ]
    before_df = load_customers(*rows)
    monkeypatch.setattr("coverhouse.plans.dimensions.staged", None)
    assert_tables_equal(load_customers(*rows[::-1]), before_df)


def test_same_day_corrections_leave_zero_length_versions(spark, tables):
    source_dir = tables(
        policyholders=[living_at("A", APRIL), living_at("B", TODAY)],
        policyholder_redeliveries=[
            living_at("A", APRIL, referral_code=""),
            living_at("A", TODAY),
            living_at("C", TODAY, customer_id=2),
        ],
    )
    history_df = jobs.load_dimension_incrementally(spark, source_dir)
    assert values(
        history_df, "customer_id", "valid_from", "delivery", "valid_to", "address"
    ) == [
        (1, APRIL, 1, TODAY, "A"),
        (1, TODAY, 1, TODAY, "B"),
        (1, TODAY, 2, None, "A"),
        (2, TODAY, 2, None, "C"),
    ]


def test_repairs_legacy_gaps_overlaps_and_current_flags(spark, tables):
    columns = ("customer_key", "customer_id", "valid_from", "valid_to", "is_current")
    legacy_rows = [
        (1, 1, OCTOBER, TODAY, True),
        (2, 1, JANUARY, JANUARY, False),
        (3, 1, APRIL, TODAY, False),
        (4, 2, OCTOBER, None, True),
        (5, None, OCTOBER, None, True),
    ]
    source_dir = tables(
        legacy_customer_dim=[dict(zip(columns, row)) for row in legacy_rows]
    )
    assert values(
        jobs.repair_customer_history(spark, source_dir), *columns, "action"
    ) == [
        (1, 1, OCTOBER, JANUARY, False, "repaired"),
        (2, 1, JANUARY, APRIL, False, "repaired"),
        (3, 1, APRIL, None, True, "repaired"),
        (4, 2, OCTOBER, None, True, "kept"),
        (5, None, OCTOBER, None, True, "quarantined"),
    ]


def test_backfill_preserves_surrogate_keys_and_later_loads_extend_history(
    spark, tables, warehouse, load_customers
):
    addresses_by_customer = {1: "ABA", 2: "ABB", 3: "AAB", 4: "-B-", 5: "A-B"}
    rows = [
        living_at(address, day, customer_id=customer_id)
        for customer_id, addresses in addresses_by_customer.items()
        for address, day in zip(addresses, EXTRACT_DATES)
        if address != "-"
    ]
    on_time_rows = [row for row in rows if row["extract_date"] != JANUARY]
    old_keys = values(load_customers(*on_time_rows), CUSTOMER.key)
    extracts_df = open_sources(spark, tables(policyholders=rows)).read("policyholders")
    backfill_extract(warehouse, CUSTOMER, extracts_df, JANUARY)
    mtimes_before = get_file_mtimes(warehouse.root)
    backfill_extract(warehouse, CUSTOMER, extracts_df, JANUARY)
    assert get_file_mtimes(warehouse.root) == mtimes_before

    history_df = load_customers(living_at("C", TODAY, customer_id=4))
    is_new = f"customer_key > {max(old_keys)}"
    assert values(
        history_df, "customer_id", "valid_from", "valid_to", "address", is_new
    ) == [
        (1, OCTOBER, JANUARY, "A", False),
        (1, JANUARY, APRIL, "B", True),
        (1, APRIL, None, "A", True),
        (2, OCTOBER, JANUARY, "A", False),
        (2, JANUARY, None, "B", False),
        (3, OCTOBER, APRIL, "A", False),
        (3, APRIL, None, "B", False),
        (4, JANUARY, TODAY, "B", True),
        (4, TODAY, None, "C", True),
        (5, OCTOBER, APRIL, "A", False),
        (5, APRIL, None, "B", False),
    ]
    assert sorted(set(values(history_df, CUSTOMER.key)))[:-4] == old_keys


@pytest.mark.parametrize(
    "job", [jobs.load_dimension_incrementally, jobs.repair_customer_history]
)
def test_rerun_does_not_rewrite_stored_history(spark, awkward, tmp_path, job):
    first_df = job(spark, awkward, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "warehouse" / CUSTOMER.name)
    assert_tables_equal(job(spark, awkward, str(tmp_path)), first_df)
    assert get_file_mtimes(tmp_path / "warehouse" / CUSTOMER.name) == mtimes_before


def test_policy_customer_key_is_null_until_missing_customer_reappears(
    spark, warehouse, tables
):
    customer_keys = []
    for day, customer_id in zip(EXTRACT_DATES, (1, 2, 1)):
        source_dir = tables(
            policyholders=[{"customer_id": customer_id, "extract_date": day}],
            policies=[{"policy_id": "P", "customer_id": 1, "extract_date": day}],
        )
        load_dimensions(
            warehouse, open_sources(spark, source_dir), [POLICY], close_missing=True
        )
        customer_keys += values(all_versions(warehouse, POLICY), "customer_key")
    old, new = values(
        all_versions(warehouse, CUSTOMER).filter("customer_id = 1"), CUSTOMER.key
    )
    assert customer_keys == [old, None, new]


def test_stored_age_is_unchanged_and_as_of_read_recomputes_it(
    load_customers, warehouse
):
    attrs = {"birth_date": date(2000, 1, 1)}
    history_df = load_customers(
        living_at("A", OCTOBER, **attrs), living_at("A", TODAY, **attrs)
    )
    assert values(history_df, "age") == [24]
    assert values(get_versions_as_of(warehouse, CUSTOMER, TODAY), "age") == [25]


def test_policy_product_key_is_updated_without_new_policy_extract(
    spark, warehouse, tables
):
    initial_dir = tables(
        products=[{"product_id": 1, "product_name": "Old", "extract_date": APRIL}],
        policies=[{"policy_id": "P", "product_id": 1, "extract_date": APRIL}],
    )
    updated_dir = tables(products=[{"product_id": 1, "product_name": "New"}])
    for source_dir in (initial_dir, updated_dir):
        load_dimensions(warehouse, open_sources(spark, source_dir), [POLICY])
    (current_key,) = values(get_current_versions(warehouse, PRODUCT), "product_key")
    policies_df = all_versions(warehouse, POLICY)
    assert values(policies_df, "product_key", "date(updated_at)") == [
        (current_key, TODAY)
    ]


def test_policies_are_not_stored_if_their_customers_fail_to_load(
    spark, warehouse, tables
):
    conflicting = [living_at("A", TODAY), living_at("B", TODAY)]
    source_dir = tables(
        policyholders=conflicting, policies=[{"policy_id": "P", "customer_id": 1}]
    )
    with pytest.raises(Exception, match="different rows"):
        load_dimensions(warehouse, open_sources(spark, source_dir), [POLICY])
    assert not warehouse.table(POLICY.layout).exists()


def test_legacy_merge_preserves_keys_and_is_idempotent(spark, awkward, tmp_path):
    merged_df = jobs.merge_into_legacy_dimension(spark, awkward, str(tmp_path))
    new_keys = values(merged_df.filter("legacy_key IS NULL"), "customer_key")
    assert len(set(new_keys)) == len(new_keys)
    assert min(new_keys) > max(
        values(merged_df.filter("legacy_key IS NOT NULL"), "legacy_key")
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert_tables_equal(
        jobs.merge_into_legacy_dimension(spark, awkward, str(tmp_path)), merged_df
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_invalid_legacy_history_does_not_duplicate_policies_or_facts(
    spark, awkward, tmp_path
):
    def key_counts(df, *key_columns):
        return set(values(df.groupBy(*key_columns).count(), "count"))

    root = str(tmp_path)
    customers_df = jobs.merge_into_legacy_dimension(spark, awkward, root)
    assert (
        max(
            key_counts(
                customers_df.filter("is_current AND customer_id >= 0"), "customer_id"
            )
        )
        > 1
    )
    assert key_counts(
        jobs.load_dim_policy(spark, awkward, root), "policy_id", "valid_from"
    ) == {1}
    assert key_counts(
        load_fact_customer_service(spark, awkward, root), "service_id"
    ) == {1}


def test_extend_calendar_adds_only_missing_years(warehouse):
    for day in (TODAY, TODAY, date(2026, 3, 1)):
        extend_calendar(warehouse, day)
    counts_df = warehouse.table(CALENDAR).read().groupBy("added_on").count()
    assert values(counts_df, "added_on", "count") == [
        (TODAY, 4018),
        (date(2026, 3, 1), 365),
    ]
