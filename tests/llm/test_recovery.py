import pytest

from coverhouse.llm import jobs
from tests.compare import values


@pytest.fixture
def lost_attempts(spark, monkeypatch):
    """Simulate task retries: run each Arrow task on one row, discard the result, then rerun it."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_retry(df, func, schema):
        def run_with_retry(batches):
            batches = [*batches]
            for _ in func(batch.slice(0, 1) for batch in batches[:1]):
                pass
            return func(iter(batches))

        return map_in_arrow(df, run_with_retry, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_retry)


def test_ignores_archives_from_failed_attempts(spark, corpus, tmp_path, lost_attempts):
    pages = [
        (n, f"http://example.com/{n}", html) for n, html in enumerate(["a", "bb", "a"])
    ]
    result_df = jobs.archive_pages(spark, corpus(pages=pages), target=str(tmp_path))
    expected = [(0, 1, None), (1, 2, None), (2, 1, 0)]
    assert values(result_df, "page_id", "payload_bytes", "refers_to") == expected
    referenced_archives = set(
        values(spark.read.parquet(f"{tmp_path}/captures"), "archive")
    )
    assert referenced_archives < {file.name for file in tmp_path.glob("*.warc.gz")}


def test_ignores_token_files_from_failed_attempts(
    spark, corpus, tmp_path, lost_attempts
):
    corpus_dir = corpus(documents=[(3, "c"), (1, "a b"), (2, None)])
    result_df = jobs.export_token_files(spark, corpus_dir, target=str(tmp_path))
    assert values(result_df, "doc_id", "start", "n_tokens") == [
        (1, 0, 3),
        (2, 3, 1),
        (3, 4, 2),
    ]
    referenced_shards = set(values(spark.read.parquet(f"{tmp_path}/manifest"), "name"))
    assert referenced_shards < {file.stem for file in tmp_path.glob("*.tokens")}
