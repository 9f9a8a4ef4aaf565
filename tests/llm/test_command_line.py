import pyarrow.parquet as pq
import pytest

from coverhouse.llm.__main__ import main
from coverhouse.llm.token_files import read_token_files
from tests.compare import values


def test_job_writes_result(spark, corpus, tmp_path):
    corpus_dir = corpus(documents=[(1, "same"), (2, "same"), (3, None)])
    main(["document_fingerprints", corpus_dir, str(tmp_path / "result")])
    fingerprints = pq.read_table(tmp_path / "result")["fingerprint"]
    assert (len(fingerprints), len(fingerprints.unique())) == (3, 2)


def test_exports_token_files_to_target_directory(spark, corpus, tmp_path):
    corpus_dir = corpus(documents=[(2, "b"), (1, "a")])
    target_dir = str(tmp_path / "tokens")
    main(
        [
            "export_token_files",
            corpus_dir,
            str(tmp_path / "result"),
            "--target",
            target_dir,
        ]
    )
    assert values(read_token_files(spark, target_dir), "doc_id", "start") == [
        (1, 0),
        (2, 2),
    ]


def test_archive_pages_requires_target_directory():
    with pytest.raises(SystemExit):
        main(["archive_pages", "corpus", "result"])
