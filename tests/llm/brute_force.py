"""Brute-force reference implementations of the operators in pure Python."""

from __future__ import annotations

import re
from collections.abc import Iterable
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return (id, degree, root, is_root) per node, where root is its component's smallest id."""
    adjacency = {node_id: set() for node_id in sorted(ids)}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    roots = {}
    for start in adjacency:
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += adjacency[node]
    return [
        (n, len(neighbours), roots[n], roots[n] == n)
        for n, neighbours in adjacency.items()
    ]


def reference_repair(rows: Iterable[tuple]) -> tuple:
    """Return the metrics, edit script and digest for one conversation's (turn, role, text) rows."""
    normalized = [(turn, role or "", text or "") for turn, role, text in rows]
    normalized.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    messages = [row[1:] for row in normalized]
    defects = []
    for index, (role, text) in enumerate(messages):
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        checks = [
            not last_char,
            (role, text) in messages[:index],
            last_char not in ".!?",
            True,
        ]
        defects.append(["blank", "duplicate", "truncated", None][checks.index(True)])
    turn_numbers = {row[0] for row in normalized} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
    )
    cost, script, lines = _search_edit_scripts(messages, defects)
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (
        gaps,
        *defect_counts,
        invalid_transitions,
        cost,
        script,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def _search_edit_scripts(messages: list[tuple], defects: list) -> tuple:
    """Find the minimum-cost edit script by uniform-cost search, breaking ties in ASCII order."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, script, index, lines = heappop(heap)
        role_initials = "".join(line[0] for line in lines)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (index, role_initials[-1:]) in visited
        ):
            continue
        visited.add((index, role_initials[-1:]))
        if index == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, script, lines
        edits = [(2, "I", [f"{role}:"]) for role in ("user", "assistant")]
        if index < len(messages):
            (original_role, text), penalty = (
                messages[index],
                defects[index] == "truncated",
            )
            edits.append((3, "D", []))
            if defects[index] in (None, "truncated"):
                edits.append((penalty, "K", [f"{original_role}:{text}"]))
                edits += [
                    (2 + penalty, "R", [f"{role}:{text}"])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, new_lines in edits:
            heappush(
                heap,
                (
                    cost + edit_cost,
                    script + edit,
                    index + (edit != "I"),
                    (*lines, *new_lines),
                ),
            )
