"""Find minimum-cost edits that make roles match `(s?(ua)+)?`, using dynamic programming over runs.

Each row is encoded as a symbol: its role initial (`s`, `u` or `a`) or `o` for any other role,
uppercased if the row is truncated, or `-` if it must be deleted. The edits are Keep, Rerole (change
the role), Delete and Insert, and a script is a string of their initials. Ties between minimum-cost
scripts are broken by ASCII order.

Each symbol defines a cost matrix over the pattern's four states, and the matrix of a sequence is
the min-plus product of its symbols' matrices. A run of identical symbols uses binary
exponentiation, with one cached power per set bit of its length. Every product stores backpointers
to its intermediate states, from which the script is reconstructed.

Each matrix entry holds a cost and the rank of its script among those with the same start state.
Scripts that end on the same row are never prefixes of one another, so comparing ranks is equivalent
to comparing scripts, and the product remains associative under tie-breaking.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import groupby, pairwise

START, INSTRUCTED, ASKED, ANSWERED = _STATES = range(4)
FORCED_DELETE = "-"

# The cost and rank of the best script, indexed by end state.
PathCosts = Sequence[Sequence[float]]
# Path costs, indexed by start state.
Transition = Sequence[PathCosts]

# End-of-conversation sentinel. Transitions from any accepting state back to START.
_END = "$"
_COSTS = {"": 0, "K": 0, "R": 2, "D": 3, "I": 2}
_TRUNCATION_COST = 1
_NEXT_STATE = {
    (START, "s"): INSTRUCTED,
    (START, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
_IDENTITY_TRANSITION = [
    [(0 if start == end else math.inf, 0) for end in _STATES] for start in _STATES
]


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _state_after_expected_role(state: int) -> int:
    return _NEXT_STATE[state, _expected_role(state)[0]]


def _allowed_edits(state: int, symbol: str) -> dict[str, int]:
    """Map each edit that can consume `symbol` to the resulting state."""
    if symbol == _END:
        return {"": START} if state in (START, ANSWERED) else {}
    if symbol == FORCED_DELETE:
        return {"D": state}
    keep_state = _NEXT_STATE.get((state, symbol.lower()))
    return {"D": state, "R": _state_after_expected_role(state)} | (
        {} if keep_state is None else {"K": keep_state}
    )


@cache
def _single_symbol_scripts(symbol: str, state: int) -> list[tuple[float, str]]:
    """Return the best (cost, script) per end state: optional inserts, then one edit of `symbol`."""
    best = [(math.inf, "")] * len(_STATES)
    for n_inserts in range(len(_STATES)):
        for edit, end in _allowed_edits(state, symbol).items():
            penalty = _TRUNCATION_COST * (symbol.isupper() and edit != "D")
            cost = n_inserts * _COSTS["I"] + _COSTS[edit] + penalty
            best[end] = min(best[end], (cost, "I" * n_inserts + edit))
        state = _state_after_expected_role(state)
    return best


def _advance(ways: PathCosts, transition: Transition) -> tuple[PathCosts, bytes]:
    """Return the min-plus vector-matrix product and a backpointer for each end state."""
    best = [
        min(
            (cost + next_costs[end][0], (rank, next_costs[end][1]), mid_state)
            for mid_state, ((cost, rank), next_costs) in enumerate(
                zip(ways, transition)
            )
        )
        for end in _STATES
    ]
    costs, ranks, backpointers = zip(*best)
    return [*zip(costs, map(sorted(ranks).index, ranks))], bytes(backpointers)


def _compose_transitions(
    first: Transition, second: Transition
) -> tuple[Transition, Sequence[bytes]]:
    return tuple(zip(*[_advance(path_costs, second) for path_costs in first]))


@cache
def _transition_power(symbol: str, exponent: int) -> tuple[Transition, Sequence[bytes]]:
    """Return the transition for 2 ** `exponent` identical symbols and each path's midpoint state."""
    if exponent:
        half, _ = _transition_power(symbol, exponent - 1)
        return _compose_transitions(half, half)
    rows = [zip(*_single_symbol_scripts(symbol, start)) for start in _STATES]
    return [
        [*zip(costs, map(sorted(scripts).index, scripts))] for costs, scripts in rows
    ], ()


@cache
def _unroll_script(symbol: str, exponent: int, start: int, end: int) -> str:
    if not exponent:
        return _single_symbol_scripts(symbol, start)[end][1]
    mid = _transition_power(symbol, exponent)[1][start][end]
    return _unroll_script(symbol, exponent - 1, start, mid) + _unroll_script(
        symbol, exponent - 1, mid, end
    )


def _split_runs_into_powers(symbols: str) -> Iterator[tuple[str, int]]:
    """Split each run of identical symbols into powers of two, yielding (symbol, exponent) pairs."""
    for symbol, run in groupby(symbols):
        length = len([*run])
        yield from (
            (symbol, bit) for bit in range(length.bit_length()) if length >> bit & 1
        )


def compute_transition(symbols: str, is_last: bool) -> Transition:
    """Compute a segment's transition matrix, so that segments can be solved independently."""
    powers = (
        _transition_power(*chunk)[0]
        for chunk in _split_runs_into_powers(symbols + _END * is_last)
    )
    return reduce(
        lambda acc, power: _compose_transitions(acc, power)[0],
        powers,
        _IDENTITY_TRANSITION,
    )


def find_optimal_states(
    transitions: Iterable[Transition], start: int = START, end: int = START
) -> tuple[int, list[int]]:
    """Return the minimum cost across consecutive transitions and the state at each boundary."""
    path_costs = _IDENTITY_TRANSITION[start]
    backpointers = []
    for transition in transitions:
        path_costs, predecessors = _advance(path_costs, transition)
        backpointers.append(predecessors)
    states = [end]
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return path_costs[end][0], states[::-1]


def find_min_cost_script(
    symbols: str, is_last: bool = True, start: int = START, end: int = START
) -> tuple[int, str]:
    """Return the minimum cost and edit script for a conversation, or a segment between two states."""
    chunks = [*_split_runs_into_powers(symbols + _END * is_last)]
    cost, states = find_optimal_states(
        (_transition_power(*chunk)[0] for chunk in chunks), start, end
    )
    return cost, "".join(
        _unroll_script(*chunk, *endpoints)
        for chunk, endpoints in zip(chunks, pairwise(states))
    )


def outcome(symbols: str, script: str, state: int = START) -> Iterator[tuple]:
    """Apply a script and yield (edit, source index, new role) for each output row.

    The source index is None for inserted rows, and the new role is None for unchanged rows.
    """
    rows = enumerate(symbols)
    for edit in script:
        source_index, symbol = (None, None) if edit == "I" else next(rows)
        if edit != "D":
            yield edit, source_index, None if edit == "K" else _expected_role(state)
        state = (
            _state_after_expected_role(state)
            if edit == "I"
            else _allowed_edits(state, symbol)[edit]
        )
