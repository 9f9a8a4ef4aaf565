import base64
import gzip
import hashlib
import random
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from coverhouse.llm import warc
from coverhouse.llm.capture_index import (
    build_index,
    capture_histories,
    index_entries,
    loser_tree_merge,
    url_key,
)
from coverhouse.llm.corpus import read_table
from coverhouse.llm.jobs import archive_pages
from coverhouse.plain_sql import load_statement
from tests.compare import assert_tables_equal, records, values
from tests.llm.made_up import EDGE_CASE_TEXTS, frame


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_edge_case_pages_round_trip_with_digests_and_revisit_refs(
    spark, corpus, like_a_cluster
):
    urls = [
        None,
        "",
        "http://a.example/ x\r\nWARC-Type: forged",
        "https://é.example/😀",
    ]
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n"]
    pages = [(50 - n, urls[n % 4], html) for n, html in enumerate(texts * 2)]
    corpus_dir = corpus(pages=pages + pages[-2:])
    report = archive_pages(spark, corpus_dir).toArrow()

    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/pages.parquet").create_view("all_pages")
        connection.sql("CREATE VIEW pages AS SELECT page_id, html FROM all_pages")
        expected = pa.table(connection.sql(load_statement("archive_pages")))
    assert_tables_equal(report.select(expected.column_names), expected)
    digests_by_id = {row["page_id"]: row["payload_digest"] for row in records(report)}
    assert digests_by_id == {page_id: digest(html) for page_id, _, html in pages}


def test_empty_corpus_returns_empty_report(spark, corpus):
    assert archive_pages(spark, corpus()).isEmpty()


def test_pages_round_trip_through_gzip_compatible_archives(spark, tmp_path):
    pages = [
        (None, "u", "long enough"),
        (2, "u", "long enough"),
        (3, "u", "ab"),
        (4, "u", "ab"),
    ]
    pages_df = frame(spark, "pages", pages).coalesce(1)
    captures_df = warc.write_archives(
        pages_df, str(tmp_path), min_revisit_bytes=3, archive_bytes=600
    )
    archive_names = sorted(set(values(captures_df, "archive")))
    assert len(archive_names) > 1
    stream = b"".join(
        gzip.decompress((tmp_path / name).read_bytes()) for name in archive_names
    )
    assert (stream.count(b"WARC/1.1\r\n"), stream.count(b"long enough")) == (4, 1)

    scanned_df = warc.scan_archives(spark, str(tmp_path), archive_names)
    assert_tables_equal(scanned_df, warc.fetch_records(captures_df, str(tmp_path)))
    assert values(
        warc.resolve_revisits(scanned_df), "page_id", "refers_to", "string(payload)"
    ) == [
        (2, None, "long enough"),
        (3, None, "ab"),
        (4, None, "ab"),
        (None, 2, "long enough"),
    ]


def test_truncated_archive_raises(spark, tmp_path):
    # Deliberately truncate the gzip stream.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\n" * 9)[:-12])
    with pytest.raises(Exception, match="cut off"):
        warc.scan_archives(spark, str(tmp_path), ["cut.warc.gz"]).collect()


def test_multi_pass_merge_sorts_histories_and_splits_hot_key(spark, corpus, tmp_path):
    rng = random.Random(1)
    start = datetime(2025, 3, 9)
    hosts = ["hot", "hot", "é", "z", "😀", "\uffff"]
    pages = [
        (
            n,
            f"http://{rng.choice(hosts)}.example/",
            str(n),
            start + timedelta(hours=n % 97),
        )
        for n in range(3_000)
    ]
    pages_df = read_table(spark, corpus(pages=pages), "pages")
    captures_df = warc.write_archives(pages_df, str(tmp_path), captured_at=col("seen"))
    index_df = build_index(captures_df.repartition(11), f"{tmp_path}/index", fan_in=3)

    actual = records(capture_histories(index_df).orderBy("position"))
    expected = sorted(
        (f"example,{url[7:-9]})/", f"{ts:%Y%m%d%H%M%S}") for _, url, _, ts in pages
    )
    assert [(row["url_key"], row["timestamp"]) for row in actual] == expected
    assert [row["position"] for row in actual] == [*range(3_000)]
    hot_key_rows = [row for row in actual if "hot" in row["url"]]
    assert [row["capture_number"] for row in hot_key_rows] == [
        *range(1, hot_key_rows[0]["n_captures"] + 1)
    ]
    range_sizes_df = index_df.groupBy("range").agg(F.sum(size("lines")).alias("lines"))
    assert max(values(range_sizes_df, "lines")) < 700 < len(hot_key_rows)
    assert values(index_entries(index_df), "page_id") == [*range(3_000)]


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "HTTP://user@WWW2.Example.com:80/A/?b=1&a=2#top": "com,example)/a?a=2&b=1",
        "https://example.com:443/a?a=2&b=1": "com,example)/a?a=2&b=1",
        "http://blog.example.com:8080": "com,example,blog:8080)/",
        "no address": "no%20address)/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merge_matches_full_sort(runs):
    assert [*loser_tree_merge(runs)] == sorted(sum(runs, []))
