import hashlib
import random
from itertools import product

import pytest
from pyspark.sql.functions import col, concat, lit

from coverhouse.llm import merkle
from tests.compare import values
from tests.llm.made_up import EDGE_CASE_TEXTS


def reference_merkle_root(text: str) -> str:
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [[]]
    for paragraph in text.split("\n"):
        sections[-1].append((hash_node("paragraph", paragraph), len(paragraph) + 1))
        if not paragraph or sections[-1][-1][0] < "4":
            sections.append([])
    nodes = [
        hash_node("section", ",".join(f"{leaf}:{size}" for leaf, size in section))
        + f":{sum(size for _, size in section)}"
        for section in sections
        if section
    ]
    return hash_node("root", ",".join(nodes))


def test_edge_case_roots_match_reference(docs):
    actual = values(
        merkle.compute_fingerprints(docs([*EDGE_CASE_TEXTS, (None, "x")])),
        "doc_id",
        "fingerprint",
    )
    assert [root for _, root in actual] == [
        reference_merkle_root(text or "") for text in [*EDGE_CASE_TEXTS, "x"]
    ]
    assert merkle.compute_fingerprints(docs([])).isEmpty()


def test_compare_versions_matches_reference_in_every_column(docs):
    def reference_similarity(left, right):
        left_set = set(left.split("\n"))
        right_set = set(right.split("\n"))
        return left == right or len("".join(left_set & right_set)) / (
            len("".join(left_set | right_set)) + 1
        )

    edited = concat("text", lit("\nmore"))
    following = lit("one\ntwo")
    report_df = merkle.compare_versions(
        docs(EDGE_CASE_TEXTS).withColumns({"edited": edited, "following": following})
    )
    expected = []
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        old, new = ("", "") if text is None else (text, f"{text}\nmore")
        digests = (
            hashlib.sha256(new.encode()).hexdigest(),
            reference_merkle_root(old),
            reference_merkle_root(new),
        )
        similarities = reference_similarity(old, new), reference_similarity(
            old, "one\ntwo"
        )
        expected.append(
            (doc_id, len(old), *digests, *similarities, len(old) + 1 if new else None)
        )
    assert values(report_df, *report_df.columns) == expected


def test_similarity_and_first_edit_for_all_pairs_of_short_texts(spark):
    rng = random.Random(2)
    paragraphs = ["", "a", "bé", "c😀c", "dddd", "e e e", "ffffff"]
    texts = {"\n".join(rng.choices(paragraphs, k=rng.randint(0, 6))) for _ in range(25)}
    texts |= {f"{text}\n{suffix}" for text in texts for suffix in ("", "a")}
    pairs_df = spark.createDataFrame(
        [*product(texts, texts)], "one string, other string"
    )
    trees_df = pairs_df.withColumns(
        {f"{c}_tree": merkle.merkle_tree(col(c)) for c in pairs_df.columns}
    )
    tree_cols = col("one_tree"), col("other_tree")
    metrics_df = trees_df.select(
        "one",
        "other",
        merkle.tree_similarity(*tree_cols),
        merkle.first_edit(*tree_cols),
    )

    for left, right, similarity, first_edit in metrics_df.collect():
        if left == right:
            assert (similarity, first_edit) == (1, None)
            continue
        left_lines, right_lines = left.split("\n"), right.split("\n")
        intersection = set(left_lines) & set(right_lines)
        union = set(left_lines) | set(right_lines)
        assert similarity == pytest.approx(
            len("".join(intersection)) / (len("".join(union)) + 1)
        )
        matches = [a == b for a, b in zip(left_lines, right_lines)] + [False]
        assert first_edit == sum(
            len(line) + 1 for line in left_lines[: matches.index(False)]
        )


def test_edits_are_located_and_other_sections_are_unchanged(docs):
    lines = [f"Paragraph 😀 {number}" for number in range(400)]
    edited = [*lines[:7], "Inserted", *lines[7:300], "Rewritten", *lines[301:]]
    before = "\n".join(lines)
    after = "\n".join(edited)
    old_df = merkle.compute_fingerprints(docs([before, "same", "gone"]))
    new_df = merkle.compute_fingerprints(docs([after, "same"]))

    texts = {(0, "removed"): before, (0, "added"): after, (2, "removed"): "gone"}
    changes = values(
        merkle.changed_paragraphs(old_df, new_df), "doc_id", "change", "start", "end"
    )
    assert [
        texts[doc_id, change][start:end] for doc_id, change, start, end in changes
    ] == [
        "Inserted",
        "Rewritten",
        "Paragraph 😀 300",
        "gone",
    ]
    (old_sections,), (new_sections,) = (
        values(df.filter("doc_id = 0"), "tree.sections") for df in (old_df, new_df)
    )
    assert len(old_sections) > 50 and len(set(new_sections) - set(old_sections)) <= 4
