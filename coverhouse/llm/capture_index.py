"""Build a single index of captures across archives, sorted by URL key and timestamp.

The index stores CDXJ lines, `<url key> <timestamp> <json>`, and is built with an external merge
sort. Each partition sorts its lines into a run, and each merge pass combines `fan_in` runs using
loser trees until one run remains. Sampled range bounds split each merge into similarly sized
ranges, so every pass uses all tasks. The bounds are compared as full lines, so the captures of a
single URL can also be split across ranges.

Runs are stored as tables of blocks: `run`, `range`, `start` (offset within the range) and `lines`.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    from_json,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    size,
    sort_array,
    split,
    struct,
    to_json,
)

from coverhouse.llm.arrays import let
from coverhouse.llm.corpus import text_or_empty
from coverhouse.llm.tasks import map_groups, map_partitions, shuffle_partitions
from coverhouse.operators.lookups import lookup
from coverhouse.operators.ordered import add_row_numbers
from coverhouse.storage.scratch import materialize, write_and_reread

T = TypeVar("T")

_BLOCK_SCHEMA = "run int, range int, start long, lines array<string>"
_BLOCK_LINES = 1_000
_SAMPLES_PER_RANGE = 30
_FIELDS = {
    "page_id": "long",
    "url": "string",
    "digest": "string",
    "record_type": "string",
    "archive": "string",
    "offset": "long",
    "length": "long",
}
# Captures the host, port, path and query of a URL, ignoring the scheme, user info and fragment.
_URL_PARTS = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)(?::(?:80|443)(?![^/?#]))?([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """Return the SURT-style sort key: `http://www.Example.com/a/?b&a` -> `com,example)/a?a&b`."""

    def to_surt(normalized: Column) -> Column:
        host, port, path, query = (
            regexp_extract(normalized, _URL_PARTS, n) for n in range(1, 5)
        )
        labels = reverse(array_remove(split(host, r"\."), ""))
        sorted_query = array_join(sort_array(array_remove(split(query, "&"), "")), "&")
        prefix = concat(array_join(labels, ","), port, lit(")/"), btrim(path, lit("/")))
        return concat_ws("?", prefix, nullif(sorted_query, lit("")))

    return let(regexp_replace(lower(url), r"[\x00-\x20]", "%20"), to_surt)


def loser_tree_merge(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """K-way merge sorted runs with a loser tree, using one comparison per level for each item.

    Run `i` is leaf `len(runs) + i`, and each internal node stores the loser of its comparison.
    When the winning run advances, only the nodes on its path to the root are compared again.
    """
    cursors = [*map(iter, runs)]
    heads = [next(cursor, None) for cursor in cursors]
    n_runs = len(cursors)
    if not n_runs:
        return

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    winners = [0] * n_runs + [*range(n_runs)]
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(cursors[winner], None)
        node = (n_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def build_index(
    captures: DataFrame,
    output_dir: str,
    fan_in: int = 128,
    lines_per_task: int = 200_000,
) -> DataFrame:
    """Sort captures written or scanned by `warc` and write the index blocks to a new directory.

    Every row is indexed, and empty input produces an empty index. Missing URLs and timestamps sort
    first, and ties within the same second are broken by the remaining fields.
    """
    digits = regexp_replace(text_or_empty("captured_at"), r"\D", "")
    line = concat_ws(
        " ",
        url_key(text_or_empty("url")),
        rpad(digits, 14, "0"),
        to_json(struct(*_FIELDS)),
    )
    lines = captures.select(line.alias("line"))
    runs = materialize(
        map_partitions(
            lines.sortWithinPartitions("line"), _build_sorted_run, _BLOCK_SCHEMA
        )
    )
    last_run, n_lines = runs.agg(F.max("run"), F.sum(size("lines"))).first()
    n_runs = (last_run or 0) + 1
    n_lines = n_lines or 1

    n_ranges = max(
        shuffle_partitions(captures.sparkSession), math.ceil(n_lines / lines_per_task)
    )
    bounds = _compute_range_bounds(runs, n_lines, n_ranges)
    while n_runs > fan_in:
        n_runs = math.ceil(n_runs / fan_in)
        runs = materialize(_merge_pass(runs, bounds[n_runs - 1 :: n_runs], fan_in))
    return write_and_reread(_merge_pass(runs, bounds, fan_in), output_dir)


def _blocks(run_id: int, range_id: int, lines: Iterator[str]) -> Iterator[tuple]:
    for block_index, block in enumerate(
        iter(lambda: [*islice(lines, _BLOCK_LINES)], [])
    ):
        yield run_id, range_id, block_index * _BLOCK_LINES, block


def _build_sorted_run(batches: Iterator[pa.RecordBatch]):
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    for block in _blocks(TaskContext.get().partitionId(), 0, lines):
        yield [*zip(block)]


def _compute_range_bounds(runs: DataFrame, n_lines: int, n_ranges: int) -> list[str]:
    """Return evenly spaced lines from a sorted sample as range bounds, one per task."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / n_lines)
    sample = materialize(
        runs.select(explode("lines").alias("line")).sample(fraction, seed=0)
    )
    stride = math.ceil(fraction * n_lines / n_ranges)
    bounds = add_row_numbers(sample, "rank", ["line"]).filter(col("rank") % stride == 0)
    return sorted(row.line for row in bounds.collect())


def _merge_pass(runs: DataFrame, bounds: list[str], fan_in: int) -> DataFrame:
    def split_blocks_by_range(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for run_id, block in zip(batch["run"].to_pylist(), batch["lines"]):
                lines = block.as_py()
                first, last = bisect_right(bounds, lines[0]), bisect_right(
                    bounds, lines[-1]
                )
                offsets = [bisect_left(lines, bound) for bound in bounds[first:last]]
                slices = [
                    (run_id // fan_in, range_id, run_id, lines[start:end])
                    for range_id, (start, end) in enumerate(
                        pairwise([0, *offsets, len(lines)]), first
                    )
                    if start < end
                ]
                yield [*zip(*slices)]

    def merge_range(slices: pa.Table):
        blocks = slices["lines"]
        first_lines = pc.list_element(blocks, 0).to_pylist()
        block_order = sorted(
            zip(slices["run"].to_pylist(), first_lines, range(len(slices)))
        )
        indices_by_run = [
            [*map(itemgetter(2), run)] for _, run in groupby(block_order, itemgetter(0))
        ]
        inputs = [
            chain.from_iterable(blocks[i].as_py() for i in run)
            for run in indices_by_run
        ]
        run_id = slices["next_run"][0].as_py()
        range_id = slices["range"][0].as_py()
        return [*zip(*_blocks(run_id, range_id, loser_tree_merge(inputs)))]

    slices = map_partitions(
        runs,
        split_blocks_by_range,
        "next_run int, range int, run int, lines array<string>",
    )
    return map_groups(slices, ["next_run", "range"], merge_range, _BLOCK_SCHEMA)


def index_entries(index: DataFrame) -> DataFrame:
    """Return one row per capture with its zero-based `position`, `url_key` and `timestamp`."""
    # The unpartitioned window and the broadcast hold only one row per task of the final pass.
    preceding = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    range_offset = coalesce(F.sum(F.sum(size("lines"))).over(preceding), lit(0))
    range_offsets = index.groupBy("range").agg(range_offset.alias("base"))
    lines = index.join(broadcast(range_offsets), "range").select(
        expr("base + start AS first"), posexplode("lines").alias("place", "line")
    )
    parts = split("line", " ", 3)
    return lines.select(
        expr("first + place AS position"),
        parts[0].alias("url_key"),
        parts[1].alias("timestamp"),
        from_json(parts[2], ", ".join(map(" ".join, _FIELDS.items()))).alias("fields"),
    ).select("position", "url_key", "timestamp", "fields.*")


def capture_histories(index: DataFrame) -> DataFrame:
    """Return the index entries with a one-based `capture_number` and `n_captures` per URL key."""
    entries = index_entries(index)
    url_stats = entries.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("n_captures")
    )
    return lookup(entries, url_stats, "url_key").select(
        *entries.columns, expr("position - first + 1 AS capture_number"), "n_captures"
    )
