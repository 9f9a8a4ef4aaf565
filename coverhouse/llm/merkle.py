"""Merkle trees of documents: equal roots mean equal texts, and differing branches locate edits.

Leaves are newline-separated paragraphs, grouped into sections by content-defined chunking. A
section ends after an empty paragraph, and after about one in four others, based on their hash.
Inserting a paragraph therefore changes only its own section. The root hashes the sections.

A tree is a struct of `root`, `sections` and the `paragraphs` of each section. A node is encoded as
`<SHA-256>:<size>`, where the size counts code points plus one newline per paragraph. Null text is
treated as empty. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_position,
    array_union,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    length,
    lit,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from coverhouse.llm.arrays import let, prefix_scan, total
from coverhouse.llm.corpus import text_or_empty, select_texts
from coverhouse.operators.lookups import lookup

# A paragraph whose hash sorts below this value ends its section.
_CLOSING_HASH = "4"


def _hash(level: str, content: Column) -> Column:
    """Hash content with a level prefix for domain separation between leaves and internal nodes."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _make_node(level: str, content: Column, size: Column) -> Column:
    return concat(_hash(level, content), lit(":"), size.cast("string"))


def _node_size(node: Column) -> Column:
    return substring_index(node, ":", -1).cast("long")


def _total_size(nodes: Column) -> Column:
    return total(transform(nodes, _node_size))


def merkle_tree(text: Column) -> Column:
    def append_separator(leaf: Column) -> Column:
        is_boundary = (leaf < _CLOSING_HASH) | leaf.endswith(":1")
        return concat(leaf, when(is_boundary, ";").otherwise(","))

    def build_tree(leaves_by_section: Column) -> Column:
        sections = transform(
            leaves_by_section,
            lambda leaves: _make_node(
                "section", array_join(leaves, ","), _total_size(leaves)
            ),
        )
        return let(
            sections,
            lambda nodes: struct(
                _hash("root", array_join(nodes, ",")).alias("root"),
                nodes.alias("sections"),
                leaves_by_section.alias("paragraphs"),
            ),
        )

    paragraphs = split(coalesce(text, lit("")), "\n")
    leaves = transform(
        paragraphs,
        lambda paragraph: _make_node("paragraph", paragraph, length(paragraph) + 1),
    )
    serialized = btrim(array_join(transform(leaves, append_separator), ""), lit(",;"))
    return let(
        transform(split(serialized, ";"), lambda section: split(section, ",")),
        build_tree,
    )


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `fingerprint` (the root hash) and `tree` for each row, without a shuffle."""
    trees = select_texts(docs).select("doc_id", merkle_tree(col("text")).alias("tree"))
    return trees.select("doc_id", col("tree.root").alias("fingerprint"), "tree")


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the character-weighted Jaccard similarity (0 to 1) of two trees' distinct paragraphs.

    Only equal texts score 1, because differing roots count as one unshared character.
    """

    def count_chars(leaves: Column) -> Column:
        return total(transform(leaves, lambda leaf: _node_size(leaf) - 1))

    left_leaves = flatten(left["paragraphs"])
    right_leaves = flatten(right["paragraphs"])
    intersection = array_intersect(left_leaves, right_leaves)
    union = array_union(left_leaves, right_leaves)
    similarity = count_chars(intersection) / (count_chars(union) + 1)
    return when(left["root"] == right["root"], 1.0).otherwise(similarity)


def first_edit(left: Column, right: Column) -> Column:
    """Return the 0-based code point offset of the first differing paragraph, or null if none.

    The search descends only into the first section that differs.
    """

    def count_common_prefix(left_nodes: Column, right_nodes: Column) -> Column:
        matches = zip_with(left_nodes, right_nodes, lambda x, y: x.eqNullSafe(y))
        return (array_position(matches, False) - 1).cast("int")

    def find_edit_offset(section_index: Column) -> Column:
        left_leaves = get(left["paragraphs"], section_index)
        right_leaves = get(right["paragraphs"], section_index)
        offset_in_section = _total_size(
            F.slice(left_leaves, 1, count_common_prefix(left_leaves, right_leaves))
        )
        return _total_size(F.slice(left["sections"], 1, section_index)) + coalesce(
            offset_in_section, lit(0)
        )

    edit_offset = let(
        count_common_prefix(left["sections"], right["sections"]), find_edit_offset
    )
    return when(left["root"] != right["root"], edit_offset)


def compare_versions(versions: DataFrame) -> DataFrame:
    """Compare each `text` with its `edited` version and, as a baseline, with the `following` text.

    Returns `doc_id`, `n_chars`, a digest of the edited text, both fingerprints, both similarity
    scores and the `first_edit` offset. Requires no shuffle.
    """
    texts = {name: text_or_empty(name) for name in ("text", "edited", "following")}
    trees = versions.select(
        "doc_id",
        length(texts["text"]).cast("long").alias("n_chars"),
        sha2(texts["edited"], 256).alias("edited_sha256"),
        *[merkle_tree(text).alias(name) for name, text in texts.items()],
    )
    original, edited, following = map(col, texts)
    return trees.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        original["root"].alias("fingerprint"),
        edited["root"].alias("edited_fingerprint"),
        tree_similarity(original, edited).alias("near_edited"),
        tree_similarity(original, following).alias("near_next"),
        first_edit(original, edited).alias("first_edit"),
    )


def changed_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two `compute_fingerprints` outputs by `doc_id`, level by level, without their texts.

    Returns `doc_id`, `change` (removed or added), and the `start` and `end` of each paragraph
    missing from the other side's differing sections. A document that exists on only one side, or
    has a null id, is reported as entirely changed. Paragraphs that only moved are not reported.
    """
    sides = [
        side.selectExpr("doc_id", "fingerprint AS node", "tree") for side in (old, new)
    ]
    sections = [_explode_sections(side) for side in _anti_join_both_sides(*sides)]
    paragraphs = [
        _explode_paragraphs(side) for side in _anti_join_both_sides(*sections)
    ]
    removed, added = (
        side.select("doc_id", lit(change).alias("change"), "start", "end")
        for change, side in zip(
            ("removed", "added"), _anti_join_both_sides(*paragraphs)
        )
    )
    return removed.union(added)


def _anti_join_both_sides(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    join_keys = ["doc_id", "node"]
    return [
        lookup(df, other_df.select(join_keys).distinct(), join_keys, "anti")
        for df, other_df in ((left, right), (right, left))
    ]


def _explode_sections(documents: DataFrame) -> DataFrame:
    with_offsets = documents.select(
        "doc_id",
        col("tree.sections").alias("node"),
        prefix_scan(transform("tree.sections", _node_size)).alias("after"),
        col("tree.paragraphs").alias("leaves"),
    )
    return with_offsets.select("doc_id", inline(arrays_zip("node", "after", "leaves")))


def _explode_paragraphs(sections: DataFrame) -> DataFrame:
    with_offsets = sections.select(
        "doc_id",
        (col("after") - _node_size(col("node"))).alias("base"),
        col("leaves").alias("node"),
        prefix_scan(transform("leaves", _node_size)).alias("after"),
    )
    leaves = with_offsets.select("doc_id", "base", inline(arrays_zip("node", "after")))
    next_offset = col("base") + col("after")
    return leaves.withColumns(
        {"start": next_offset - _node_size(col("node")), "end": next_offset - 1}
    )
