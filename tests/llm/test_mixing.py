import math
import random
from collections import Counter

import pytest

from coverhouse.llm import mixing
from coverhouse.llm.jobs import CURRICULUM, source_mix
from tests.compare import assert_tables_equal, records, values
from tests.llm.made_up import EDGE_CASE_TEXTS


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [name for name in shares if shares[name] > 3 * sizes[name]]
        ):
            return capped | shares
        for name in over_cap:
            capped[name] = 3 * sizes[name]
            del weights[name]


def assert_mix_matches_targets(plan, rows):
    word_counts = [
        (n, source, len((text or "").encode().split())) for n, text, source in rows
    ]
    actual = records(plan)
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in actual
    ) == Counter(word_counts)
    sizes = Counter()
    for _, source, size in word_counts:
        sizes[source] += size
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in actual if row["source"] == source]
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(row["taken"] <= 3 * row["size"] for row in source_rows)
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            0.5, 0.005 * target
        )


def test_corpus_mix_meets_targets(spark, delivered, documents):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in documents]
    mixed = source_mix(spark, delivered).toArrow()
    assert_mix_matches_targets(mixed, rows)
    assert mixed["first_position"] == mixed.sort_by("first_position")["first_position"]


def test_job_word_counts_match_plan_for_edge_cases(spark, corpus, like_a_cluster):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", None)
    ] * 50
    rows += [(5, "a repeated id", "other"), (6, "word " * 90_000, "other")]
    assert_mix_matches_targets(source_mix(spark, corpus(documents=rows)), rows)
    assert source_mix(spark, corpus()).isEmpty()


def test_last_sampled_document_is_truncated_at_source_target(docs):
    docs_df = docs(
        [(1, " é1\té2\n\né3 é4 é5 é6 é7 é8", "long"), (2, "a b c d", "short")]
    )
    schedules = mixing.schedules_by_name({"long": (1, 1), "short": (3, 3)})
    assert values(mixing.plan_mix(docs_df, schedules, tolerance=1), "taken") == [0, 8]
    plan_df = mixing.plan_mix(docs_df, schedules)
    assert values(plan_df, "target", "taken") == [(3, 3), (9, 9)]
    sampled = [
        row["document"] for row in records(mixing.training_order(docs_df, plan_df))
    ]
    assert [(row["text"], row["n_chars"]) for row in sampled] == [
        ("a b c d", None),
        (" é1\té2\n\né3", 10),
        ("a b c d", None),
        ("a", 1),
    ]


def test_mix_with_edge_cases_and_skew_is_independent_of_partitioning(
    docs, configure, like_a_cluster
):
    rng = random.Random(9)
    sources = [None, "", "Z", "a", "\uffff", "😀", *["hot"] * 40]
    rows = [
        (n, "word " * rng.randint(0, 40), rng.choice(sources)) for n in range(1_500)
    ]
    rows += [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", "hot")] * 300 + [(7, None, "silent")]
    plan_df = mixing.plan_mix(docs(rows), CURRICULUM)
    assert_mix_matches_targets(plan_df, rows)

    ordered = records(mixing.training_order(docs(rows), plan_df))
    assert [row["position"] for row in ordered] == sorted(
        values(plan_df, "explode(positions)")
    )
    sampled_words = sum(
        len(row["document"]["text"].encode().split()) for row in ordered
    )
    assert sampled_words == sum(values(plan_df, "taken"))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_tables_equal(mixing.plan_mix(docs(rows[::-1]), CURRICULUM), plan_df)


def test_cumulative_word_counts_follow_each_schedule(docs):
    rows = [
        (n, "two words", ("fading", "peaking", "left out")[n % 3]) for n in range(900)
    ]
    schedules = mixing.schedules_by_name({"fading": (2, 0), "peaking": (0, 0, 4, 0, 0)})
    plan_df = mixing.plan_mix(docs(rows), schedules, budget=0.5)
    samples = values(plan_df, "source", "explode(positions)")
    for progress in (0.1, 0.3, 0.5, 0.6, 0.9, 1):
        rise, fall = (min(max(4 * progress - start, 0), 1) for start in (1, 2))
        shares = {
            "fading": 1 - (1 - progress) ** 2,
            "peaking": (rise**2 + 1 - (1 - fall) ** 2) / 2,
        }
        for source, share in (shares | {"left out": 0}).items():
            n_words = 2 * sum(
                name == source and position <= progress for name, position in samples
            )
            assert math.isclose(n_words, 450 * share, abs_tol=1.001)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_has_zero_targets(docs, texts):
    plan_df = mixing.plan_mix(docs(texts), CURRICULUM)
    assert values(plan_df, "target", "taken") == [(0, 0)] * len(texts)


def test_rejects_negative_weight(docs):
    with pytest.raises(ValueError, match="none below 0"):
        mixing.plan_mix(docs([]), mixing.schedules_by_name({"web": (1, -1)}))
