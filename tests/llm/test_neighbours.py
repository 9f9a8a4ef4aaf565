from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import spark_partition_id

from coverhouse.llm.neighbours import with_following_text
from tests.compare import values
from tests.llm.made_up import EDGE_CASE_TEXTS


def assert_pairs_match_reference(paired_df, rows):
    texts = [(doc_id, text or "") for doc_id, text in rows]
    texts.sort(
        key=lambda row: (row[0] is None, row[0] or 0, sha256(row[1].encode()).digest())
    )
    expected = [
        (*row, next_text) for row, (_, next_text) in zip(texts, texts[1:] + texts[:1])
    ]
    assert Counter(values(paired_df, "doc_id", "text", "following")) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [5],
        [*range(300, -300, -3)],
        [2**63 - 1, -(2**63), 2**53 + 1, 2**53],
        [7, None, 7, None],
    ],
    ids=["none", "one", "ordinary", "huge", "repeated"],
)
def test_pairs_each_text_with_next_in_id_order(docs, like_a_cluster, ids):
    rows = [*zip(ids, [*EDGE_CASE_TEXTS[::-1], *map(str, range(200))])]
    assert_pairs_match_reference(with_following_text(docs(rows)), rows)


def test_null_ids_and_duplicate_rows_do_not_skew_partitions(docs, like_a_cluster):
    rows = [(None, str(number)) for number in range(2_000)] + [(1, "a copy")] * 2_000
    paired_df = with_following_text(docs(rows)).withColumn("task", spark_partition_id())
    assert_pairs_match_reference(paired_df, rows)
    assert max(Counter(values(paired_df, "task")).values()) < 1_300
