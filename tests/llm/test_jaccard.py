import random
from collections import defaultdict
from itertools import combinations

import pytest

from coverhouse.llm.departures import explode_rare_gram_groups, assign_member_tiles
from coverhouse.llm.jaccard import JaccardJoin
from coverhouse.llm.jobs import near_duplicate_documents
from tests.compare import values
from tests.llm.brute_force import find_connected_components
from tests.llm.made_up import EDGE_CASE_TEXTS, words

COLUMNS = ("doc_id", "n_links", "class_id", "kept")


def reference_links(texts: dict, n=5, threshold=0.8) -> dict:
    grams, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        tokens = (
            (text or "")
            .lower()
            .translate(dict.fromkeys(range(32), " "))
            .encode()
            .split()
        )
        grams[doc_id] = {
            tuple(tokens[i : i + n]) for i in range(max(1, len(tokens) - n + 1))
        }
        for gram in grams[doc_id]:
            inverted_index[gram].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    similarities = {
        (a, b): len(grams[a] & grams[b]) / len(grams[a] | grams[b]) for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def make_near_duplicate_texts() -> list[str]:
    """Generate a large group and a long chain of near-duplicates, plus texts sharing a passage."""
    rng = random.Random(3)
    base = words(rng, 150)
    chained = words(rng, 120)
    passage = words(rng, 60)
    texts = []
    for _ in range(120):
        variant = [*base]
        for _ in range(rng.randint(0, 3)):
            variant[rng.randrange(150)] = "edit"
        chained[rng.randrange(120)] = "drift"
        texts += map(
            " ".join, (variant, chained, passage + words(rng, len(texts) % 17))
        )
    rng.shuffle(texts)
    return texts


def test_corpus_matches_brute_force(spark, delivered, documents):
    texts = {row["doc_id"]: row["text"] for row in documents}
    actual = values(near_duplicate_documents(spark, delivered), *COLUMNS)
    assert actual == find_connected_components(texts, reference_links(texts))


def test_buckets_larger_than_a_block_yield_each_link_exactly_once(docs, like_a_cluster):
    texts = make_near_duplicate_texts()
    join = JaccardJoin(block_size=24, crowd_block_size=40)
    links = reference_links(dict(enumerate(texts)))
    assert values(join.classes(docs(texts)), *COLUMNS) == find_connected_components(
        range(len(texts)), links
    )
    canonical_ids = {texts.index(text) for text in texts}
    assert values(
        join.pairs(docs(texts)), "left_id", "right_id", "similarity"
    ) == sorted(
        (*pair, similarity)
        for pair, similarity in links.items()
        if canonical_ids.issuperset(pair)
    )


def test_deduplicating_large_groups_keeps_one_document_per_cluster(docs):
    texts = make_near_duplicate_texts()
    expected = find_connected_components(
        range(len(texts)), reference_links(dict(enumerate(texts)))
    )
    deduped_df = JaccardJoin(block_size=24, crowd_block_size=40).deduplicate(
        docs(texts)
    )
    assert values(deduped_df, "doc_id") == [row[0] for row in expected if row[3]]


@pytest.fixture
def join_without_tiles():
    class NoTilesJoin(JaccardJoin):
        def _verify(self, tile):
            raise AssertionError("A tile of pairs was verified.")

        def _crowds(self, candidates, all_linked):
            members_df = super()._crowds(candidates, all_linked)
            assert assign_member_tiles(
                members_df, self.block_size, self.crowd_block_size
            ).isEmpty()
            return members_df

    return NoTilesJoin(block_size=64)


def make_form_letters(count: int, blanks: int, fewest: int = 1) -> list[str]:
    """Return a template and `count` variants, each with `fewest` to `blanks` words replaced."""
    rng = random.Random(5)
    template = words(rng, 200)
    letters = []
    for letter_id in range(count):
        letter = [*template]
        for position in rng.sample(range(200), rng.randint(fewest, blanks)):
            letter[position] = f"entry{letter_id}"
        letters.append(" ".join(letter))
    return [" ".join(template), *letters]


def test_highly_similar_texts_are_linked_without_pairwise_comparison(
    docs, join_without_tiles
):
    texts = make_form_letters(1_500, blanks=1)
    texts += texts[:40]
    actual = values(join_without_tiles.classes(docs(texts)), "n_links", "class_id")
    assert actual == [(len(texts) - 1, 0)] * len(texts)


def test_less_similar_duplicates_are_dropped_without_pairwise_comparison(
    docs, join_without_tiles
):
    assert values(
        join_without_tiles.deduplicate(docs(make_form_letters(1_500, 3))), "doc_id"
    ) == [0]


def test_less_similar_duplicates_are_verified_without_full_texts(docs):
    class NoTextVerificationJoin(JaccardJoin):
        def _verify(self, tile):
            raise AssertionError("A tile of texts was verified.")

    texts = make_form_letters(400, blanks=4, fewest=2)
    expected = find_connected_components(
        range(len(texts)), reference_links(dict(enumerate(texts)))
    )
    assert values(NoTextVerificationJoin().classes(docs(texts)), *COLUMNS) == expected


def test_tile_replication_factor_plateaus_until_blocks_are_full(spark):
    def count_tile_rows(size):
        exprs = (
            "id AS node",
            "0 AS home",
            "false AS is_core",
            "sequence(1, 40) AS departures",
        )
        members_df = spark.range(size).selectExpr(*exprs, "false AS is_distant")
        return assign_member_tiles(members_df, 256, 8_192).count()

    assert [count_tile_rows(size) / size for size in (500, 2_000, 64_000, 80_000)] == [
        2,
        8,
        8,
        10,
    ]


def make_template_pages(page_entries) -> list[str]:
    """Render one page per set of six placeholder values. None leaves a placeholder empty."""
    template = words(random.Random(8), 210)
    parts = [" ".join(template[start : start + 30]) for start in range(0, 210, 30)]

    def render_page(entry_ids):
        entries = [
            "" if entry_id is None else f"entry{entry_id}" for entry_id in entry_ids
        ]
        return " ".join(map(" ".join, zip(parts, [*entries, ""])))

    return [*map(render_page, page_entries)]


def test_template_pages_are_compared_only_when_they_share_an_entry(docs):
    """Linking needs two equal entries. Each page shares one with four pages and two with another."""
    row_counts = []

    class RowCountingJoin(JaccardJoin):
        def _crowds(self, candidates, all_linked):
            members_df = super()._crowds(candidates, all_linked)
            tiles_df = assign_member_tiles(
                members_df, self.block_size, self.crowd_block_size
            )
            row_counts.extend(
                [tiles_df.count(), explode_rare_gram_groups(members_df).count()]
            )
            return members_df

    texts = make_template_pages(
        (n // 2, n // 2, n % 600, n, n, n) for n in range(3_000)
    )
    actual = values(
        RowCountingJoin().classes(docs(texts)), "doc_id", "n_links", "class_id"
    )
    assert actual == [(n, 1, n - n % 2) for n in range(3_000)]
    assert row_counts[0] == 0 and 3_000 < row_counts[1] <= 6_000


def test_prefix_filter_finds_all_links_with_rare_frequent_and_missing_entries(docs):
    rng = random.Random(9)
    pools = [
        range(25),
        range(25),
        range(400),
        [None, 0, 0, 0, 0, 0, 1],
        [0, 0, 0, 0, 0, 0, 2, 3],
    ]
    texts = make_template_pages(rng.choices(pool, k=6) for pool in pools * 70)
    expected = find_connected_components(
        range(len(texts)), reference_links(dict(enumerate(texts)))
    )
    join = JaccardJoin(block_size=24, crowd_block_size=40)
    assert values(join.classes(docs(texts)), *COLUMNS) == expected
    assert values(join.deduplicate(docs(texts)), "doc_id") == [
        row[0] for row in expected if row[3]
    ]


def test_edge_cases_match_reference(docs):
    at_threshold = ["a b c d e f g h", "A  b c d e f g h i", "a b c d e f g h i j k"]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + "more", *at_threshold])
    )
    docs_df = docs([*texts.items(), (5, "one"), (5, "a lesser text"), (None, "one")])
    expected = find_connected_components(texts, reference_links(texts))
    assert values(JaccardJoin().classes(docs_df), *COLUMNS) == [
        *expected,
        (None, 0, None, True),
    ]

    deduped_df = JaccardJoin().deduplicate(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert values(deduped_df, "doc_id") == [
        *(row[0] for row in expected if row[3]),
        None,
    ]


@pytest.mark.parametrize("texts", [[], ["alone"]])
def test_fewer_than_two_documents_yield_no_links(docs, texts):
    assert values(JaccardJoin().classes(docs(texts)), "n_links") == [0] * len(texts)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.95, 1])
def test_lsh_banding_meets_target_recall(threshold):
    bands, rows = JaccardJoin(threshold=threshold, recall=0.999, max_hashes=128).banding
    assert bands * rows <= 128 and 1 - (1 - threshold**rows) ** bands >= 0.999


def test_rejects_unreachable_recall(docs):
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoin(threshold=0.01, max_hashes=8).classes(docs([]))
