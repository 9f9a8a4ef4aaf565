"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverhouse.llm import edit_scripts
from coverhouse.llm.conversation_repair import repair_report, repair_segments
from coverhouse.llm.jobs import repaired_conversations
from coverhouse.storage.scratch import materialize
from tests.compare import values
from tests.llm.brute_force import reference_repair
from tests.llm.made_up import EDGE_CASE_TEXTS, frame

SYMBOLS = "suaoSUAO-"


def reference_edit_script(symbols: str) -> tuple[int, str]:
    rows = [
        (
            turn,
            symbol.lower(),
            "" if symbol == "-" else f"{turn}{'.' * symbol.islower()}",
        )
        for turn, symbol in enumerate(symbols)
    ]
    return reference_repair(rows)[5:7]


def assert_repair_matches_reference(segments_df, rows):
    ids = sorted(
        {row[0] for row in rows}, key=lambda conv_id: (conv_id is None, conv_id)
    )
    expected = [
        (n, *reference_repair(row[1:] for row in rows if row[0] == n)) for n in ids
    ]
    report_df = repair_report(segments_df)
    assert values(report_df, *report_df.columns) == expected


def make_dirty_rows(count: int) -> list[tuple]:
    """Generate turns with nulls, ties, gaps and duplicates, a third of them in one conversation."""
    rng = random.Random(14)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "advisor", "", None]
    rows = []
    for _ in range(count):
        conv_id = rng.choice([7, rng.randrange(150), rng.choice([None, *range(9)])])
        text = f"Line {rng.randrange(200)}{rng.choice(['.', '.', '? ', '!', '', '.)', '。'])}"
        text = rng.choice([text] * 9 + [rng.choice(EDGE_CASE_TEXTS[:-2])])
        turn = rng.choice([None, -3, *range(0, 90, 2)])
        rows += [(conv_id, turn, rng.choice(roles), text)] * rng.choice([1] * 9 + [2])
    return rows


def test_finds_first_min_cost_script_for_all_short_sequences():
    for length in range(5):
        for symbols in map("".join, product(SYMBOLS, repeat=length)):
            assert edit_scripts.find_min_cost_script(symbols) == reference_edit_script(
                symbols
            ), symbols


@settings(deadline=None, max_examples=150)
@given(st.lists(st.tuples(st.sampled_from(SYMBOLS), st.integers(1, 37)), max_size=5))
def test_runs_of_any_length_match_row_by_row_reference(runs):
    symbols = "".join(symbol * length for symbol, length in runs)
    assert edit_scripts.find_min_cost_script(symbols) == reference_edit_script(symbols)


def test_million_row_run_needs_few_matrix_products(monkeypatch):
    advance, calls = edit_scripts._advance, []
    monkeypatch.setattr(
        edit_scripts, "_advance", lambda *args: calls.append(1) or advance(*args)
    )
    assert edit_scripts.find_min_cost_script("u" * 10**6) == (
        10**6,
        "KR" * (10**6 // 2),
    )
    assert len(calls) < 100


def test_repaired_turns_alternate_roles(spark, corpus):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello!"),
        (2, "user", " \n"),
        (5, "user", "Why?"),
        (5, "user", "Why?"),
        (6, "user", "Because"),
    ]
    repaired_df = repaired_conversations(
        spark, corpus(conversations=[(1, *row) for row in turns[::-1]])
    )
    assert values(repaired_df, "place", "turn", "role", "text", "edit") == [
        (0, 0, "system", "Be brief.", "K"),
        (1, None, "user", "", "I"),
        (2, 1, "assistant", "Hello!", "K"),
        (3, 5, "user", "Why?", "K"),
        (4, 6, "assistant", "Because", "R"),
    ]


def test_edge_cases_in_unsplit_conversations_match_reference(spark):
    rows = make_dirty_rows(900) + [
        (200, n, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(201, None, None, None)]
    assert_repair_matches_reference(
        repair_segments(frame(spark, "conversations", rows)), rows
    )


def test_long_conversations_are_segmented_and_match_reference(spark, like_a_cluster):
    rows = (
        make_dirty_rows(900)
        + [(300, 1, "user", "Again.")] * 400
        + [(7, 9, "user", "a" * 5_000)]
    )
    segments_df = materialize(
        repair_segments(frame(spark, "conversations", rows), segment_bytes=700)
    )
    assert_repair_matches_reference(segments_df, rows)
    assert max(values(segments_df, "length(replace(audit, 'I'))")) <= 11
    assert set(values(segments_df, "is_whole")) == {False, True}


def test_gap_count_handles_extreme_turn_numbers(spark):
    rows = [(1, -(2**63)), (1, 2**63 - 1), (2, 2**63 - 1), (2, 0), (3, -(2**63))]
    report_df = repair_report(repair_segments(frame(spark, "conversations", rows)))
    assert values(report_df, "conv_id", "gaps") == [(1, None), (2, 2**63 - 2), (3, 0)]


def test_typical_conversations_are_shuffled_once(spark, delivered, capsys):
    turns_df = spark.read.parquet(f"{delivered}/conversations.parquet")
    repair_report(repair_segments(turns_df)).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


@pytest.mark.parametrize("step", [repair_report, lambda segments_df: segments_df])
def test_empty_input_returns_no_rows(spark, step):
    assert step(repair_segments(frame(spark, "conversations", []))).isEmpty()
