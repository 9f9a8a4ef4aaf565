"""Test that streams produce the same result regardless of micro-batch boundaries or replays."""

import os
import random
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coverhouse.jobs.dimensions import VALIDITY_COLUMNS
from coverhouse.jobs.streams import stream_dim_customer, stream_fact_claim
from coverhouse.plans.dimensions import CUSTOMER, all_versions, load_dimensions
from coverhouse.plans.facts import SALES_ACTIVITY, read_fact_with_rejects, load_fact
from coverhouse.sources.catalog import open_sources
from coverhouse.storage.table import Table
from coverhouse.streaming import service
from coverhouse.streaming.arrivals import process_available, start_stream
from coverhouse.streaming.claims import CLAIM_FEED, CLAIM_STATES
from coverhouse.streaming.customers import CUSTOMER_FEED, SUPERSEDED_EXTRACTS
from coverhouse.streaming.sales import build_sales_feed
from tests.compare import (
    assert_matches_sql,
    assert_tables_equal,
    get_file_mtimes,
    values,
)
from tests.made_up import APRIL, TODAY, write_rows


@pytest.fixture
def trickle(warehouse, awkward, tmp_path):
    """Stream the edge-case data in three batches, stopping after each, then replay the last."""

    def run_feed(feed, in_order=False):
        rows = pq.read_table(f"{awkward}/{feed.source.name}.parquet").to_pylist()
        random.Random(3).shuffle(rows)
        if in_order:
            rows.sort(key=lambda row: row["extract_date"])
        landing_dir = tmp_path / "landing"
        batch_size = len(rows) // 3 + 1
        for i in range(0, len(rows), batch_size):
            write_rows(
                landing_dir / f"{i}.parquet", feed.source.name, rows[i : i + batch_size]
            )
            process_available(feed, warehouse, str(landing_dir))
        for commit_file in Path(warehouse.root, "_progress", feed.name, "commits").glob(
            "*2*"
        ):
            commit_file.unlink()
        replay_query = start_stream(feed, warehouse, str(landing_dir))
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0]["batchId"] == 2

    return run_feed


def test_customer_history_handles_extracts_split_across_batches(
    trickle, warehouse, awkward
):
    trickle(CUSTOMER_FEED, in_order=True)
    history_df = all_versions(warehouse, CUSTOMER)
    actual_df = history_df.select(*CUSTOMER.tracking.columns, *VALIDITY_COLUMNS)
    assert_matches_sql(actual_df, "stream_dim_customer", awkward)
    assert len(set(values(history_df, "customer_key"))) == history_df.count()


def test_claim_states_handle_out_of_order_changes(trickle, warehouse, awkward):
    trickle(CLAIM_FEED)
    states_df = warehouse.table(CLAIM_STATES).read().drop("changed_in")
    assert_matches_sql(states_df, "stream_fact_claim", awkward)


def test_streamed_sales_match_full_reload(spark, trickle, warehouse, awkward):
    sources = open_sources(spark, awkward)
    load_dimensions(
        warehouse, sources, SALES_ACTIVITY.dimensions, calendar_around=TODAY
    )
    trickle(build_sales_feed(TODAY))
    streamed_df = read_fact_with_rejects(warehouse, SALES_ACTIVITY)
    load_fact(warehouse, sources, SALES_ACTIVITY, TODAY)
    assert_tables_equal(streamed_df, read_fact_with_rejects(warehouse, SALES_ACTIVITY))


def test_daily_metrics_count_late_and_duplicate_rows_once(trickle, warehouse, awkward):
    trickle(service.DAILY_FEED)
    assert_matches_sql(
        service.read_daily_metrics(warehouse), "stream_service_daily", awkward
    )


def test_episodes_handle_out_of_order_contacts(trickle, warehouse, awkward):
    trickle(service.EPISODE_FEED)
    assert_matches_sql(
        service.read_episodes(warehouse), "stream_service_episodes", awkward
    )


def test_resumed_stream_skips_processed_files(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    write_rows(landing_dir / "first.parquet", "claims", [{"claim_id": "A"}])
    process_available(CLAIM_FEED, warehouse, str(landing_dir))
    # Corrupt the processed file so the stream fails if it is read again.
    (landing_dir / "first.parquet").write_text("not Parquet")
    write_rows(landing_dir / "second.parquet", "claims", [{"claim_id": "B"}])
    process_available(CLAIM_FEED, warehouse, str(landing_dir))
    assert values(warehouse.table(CLAIM_STATES).read(), "claim_id") == ["A", "B"]


def test_stream_ingests_file_with_old_mtime(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    write_rows(landing_dir / "fresh.parquet", "claims", [{"claim_id": "A"}])
    process_available(CLAIM_FEED, warehouse, str(landing_dir))
    write_rows(landing_dir / "restored.parquet", "claims", [{"claim_id": "B"}])
    os.utime(landing_dir / "restored.parquet", (10**9, 10**9))
    process_available(CLAIM_FEED, warehouse, str(landing_dir))
    assert values(warehouse.table(CLAIM_STATES).read(), "claim_id") == ["A", "B"]


def test_micro_batches_keep_aqe_enabled_for_skew_handling(warehouse, tmp_path):
    aqe_settings = []

    def capture_aqe(_, batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    write_rows(tmp_path / "landing" / "one.parquet", "claims", [{"claim_id": "A"}])
    process_available(
        replace(CLAIM_FEED, apply=capture_aqe), warehouse, str(tmp_path / "landing")
    )
    assert aqe_settings == ["true"]


@pytest.fixture
def contacts_after(spark, tables):
    """Build a batch of one customer's contacts at the given hour offsets from 2025-01-01."""

    def make_batch(*hour_offsets):
        timestamps = [
            datetime(2025, 1, 1) + timedelta(hours=offset) for offset in hour_offsets
        ]
        rows = [
            {"service_id": str(t), "customer_id": 1, "interaction_date": t}
            for t in timestamps
        ]
        return open_sources(spark, tables(service_interactions=rows)).read(
            "service_interactions"
        )

    return make_batch


def test_late_contact_merges_episodes_at_72_hour_boundary(warehouse, contacts_after):
    service.EPISODE_FEED.apply(warehouse, contacts_after(0, 144, 217))
    assert values(service.read_episodes(warehouse), "contacts") == [1, 1, 1]
    service.EPISODE_FEED.apply(warehouse, contacts_after(72))
    assert values(service.read_episodes(warehouse), "contacts") == [1, 3]


def test_retry_aggregates_contacts_written_before_failure(
    warehouse, contacts_after, monkeypatch
):
    def raise_connection_error(*args):
        raise ConnectionError("the cluster is gone")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace", raise_connection_error)
        service.DAILY_FEED.apply(warehouse, contacts_after(1, 2))
    service.DAILY_FEED.apply(warehouse, contacts_after(1, 2))
    assert values(service.read_daily_metrics(warehouse), "interactions") == [2]


def test_customer_backfill_rerun_skips_old_extracts(
    spark, awkward, warehouse, tmp_path
):
    assert_tables_equal(
        *(stream_dim_customer(spark, awkward, str(tmp_path)) for _ in range(2))
    )
    assert not warehouse.table(SUPERSEDED_EXTRACTS).exists()


def test_superseded_customer_extract_is_quarantined(spark, warehouse, tables):
    for address, day in (("new", TODAY), ("old", APRIL), ("old", APRIL)):
        source_dir = tables(
            policyholders=[{"customer_id": 1, "address": address, "extract_date": day}]
        )
        CUSTOMER_FEED.apply(
            warehouse, open_sources(spark, source_dir).read("policyholders")
        )
    assert values(all_versions(warehouse, CUSTOMER), "address") == ["new"]
    assert values(warehouse.table(SUPERSEDED_EXTRACTS).read(), "address") == ["old"]


def test_late_file_with_same_size_as_original_extract_is_quarantined(
    warehouse, tmp_path, caplog
):
    landing_dir = tmp_path / "landing"
    for i, (customer_id, day) in enumerate([(1, APRIL), (1, TODAY), (2, APRIL)]):
        row = {"customer_id": customer_id, "extract_date": day}
        write_rows(landing_dir / f"{i}.parquet", "policyholders", [row])
        start_stream(CUSTOMER_FEED, warehouse, str(landing_dir)).awaitTermination()
    assert values(warehouse.table(SUPERSEDED_EXTRACTS).read(), "customer_id") == [2]
    assert "policyholders_overtaken" in caplog.text


def test_customer_backfill_completes_partially_merged_extract(spark, tables, tmp_path):
    rows = [(1, APRIL), (2, APRIL), (3, APRIL), (1, TODAY), (3, TODAY)]
    rows = [
        {"customer_id": customer_id, "extract_date": day} for customer_id, day in rows
    ]
    for source_rows in (rows[:1], rows):
        history_df = stream_dim_customer(
            spark, tables(policyholders=source_rows), str(tmp_path)
        )
    assert values(history_df, "customer_id", "valid_from") == [
        (1, APRIL),
        (2, APRIL),
        (3, APRIL),
    ]


def test_rerun_does_not_copy_files_to_landing_dir(spark, awkward, tmp_path):
    stream_fact_claim(spark, awkward, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "landing")
    stream_fact_claim(spark, awkward, str(tmp_path))
    assert get_file_mtimes(tmp_path / "landing") == mtimes_before


def test_backlog_is_processed_in_multiple_batches(warehouse, tmp_path):
    for i, (claim_id, day) in enumerate([("A", TODAY), ("B", TODAY), ("A", APRIL)]):
        row = {"claim_id": claim_id, "extract_date": day}
        write_rows(tmp_path / "landing" / f"{i}.parquet", "claims", [row])
    query = start_stream(
        CLAIM_FEED, warehouse, str(tmp_path / "landing"), batch_bytes=1
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    states_table = warehouse.table(CLAIM_STATES)
    assert values(states_table.read(), "claim_id", "extract_date") == [
        ("A", TODAY),
        ("B", TODAY),
    ]
    assert states_table.unused_folders() == []


def test_long_running_sales_stream_sets_snapshot_date_per_batch(
    spark, tables, one_policy
):
    feed = build_sales_feed(iter([APRIL, TODAY]).__next__)
    for activity_id in "AB":
        source_dir = tables(sales_activities=[{"activity_id": activity_id}])
        feed.apply(one_policy, open_sources(spark, source_dir).read("sales_activities"))
    assert values(
        read_fact_with_rejects(one_policy, SALES_ACTIVITY), "snapshot_date"
    ) == [APRIL, TODAY]
    assert one_policy.table(SALES_ACTIVITY.layout).read().isEmpty()
