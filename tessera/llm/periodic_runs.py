"""Runs of repeated phrases in texts, found while their words arrive.

A run is a stretch of words in which every word equals the one a period before
it, and which cannot be made longer. For every power of two w, each completed
block of w words becomes a catcher. It waits for its own copy at a distance of
w to 2w - 1 words; as blocks are aligned, exactly one catcher of each width
waits at any time, so an appended word costs one comparison of suffixes per
width. A catch is a new square. It is extended both ways until words differ,
and all squares of one run merge into it.

Words are runs of characters other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Catchers see every run of this many periods, not every shorter one.
FEWEST_PERIODS = 3
#: Words appended in one step.
STEP_WORDS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are equal in turn."""
    n, done, width = min(len(a), len(b)), 0, 64
    a, b = a[:n], b[:n]
    while done < n:
        differing = np.flatnonzero(a[done:done + width] != b[done:done + width])
        if len(differing):
            return done + int(differing[0])
        done, width = done + width, 4 * width
    return n


class SquareCatcher:
    """The runs of a growing sequence of word numbers, as {(start, period): end}."""

    def __init__(self) -> None:
        self.words = np.empty(0, np.int64)
        self.runs: dict[tuple[int, int], int] = {}

    def append(self, words: np.ndarray) -> None:
        """Add words at the end and catch the squares that they complete."""
        old = len(self.words)
        self.words = np.concatenate([self.words, words]) if old else np.asarray(words, np.int64)
        n = len(self.words)
        growing = [run for run, end in self.runs.items() if end == old]
        for start, period in growing:
            self.runs[start, period] += _agreeing(self.words[old:], self.words[old - period:])
        powers = np.full(n + 1, _BASE)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        mixed = (self.words.astype(np.uint64) + np.uint64(1)) * _SPREAD
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((mixed ^ (mixed >> np.uint64(29))) * powers[:n], out=sums[1:])
        # For each word the farthest end of a run of a smaller period over it.
        reach = np.zeros(n, np.int64)
        for start, period in growing:
            if period == 1:
                reach[start:self.runs[start, period]] = self.runs[start, period]
        bits = 0
        while FEWEST_PERIODS << bits <= n:
            self._catch(bits, old, powers, sums, reach, [r for r in growing if r[1] >> bits == 1])
            bits += 1

    def _catch(self, bits: int, old: int, powers: np.ndarray, sums: np.ndarray, reach: np.ndarray,
               growing: list[tuple[int, int]]) -> None:
        width = 1 << bits
        ends = np.arange(max(old + 1, 2 * width), len(self.words) + 1)
        starts = ((ends >> bits) - 2) << bits
        periods = ends - width - starts
        caught = np.flatnonzero((sums[starts + width] - sums[starts]) * powers[periods] == sums[ends] - sums[ends - width])
        # A run of a smaller period over the whole catch has this period too.
        caught = caught[reach[starts[caught]] < ends[caught]]
        found = []
        if len(caught):
            n = len(self.words) + 1
            keys = np.sort(periods[caught] * n + ends[caught])
            i = 0
            while i < len(keys):
                period, end = divmod(int(keys[i]), n)
                start = end - width - period
                i += 1
                after = _agreeing(self.words[start:], self.words[start + period:])
                if after < width:
                    continue
                before = _agreeing(self.words[:start][::-1], self.words[:start + period][::-1])
                start, end = start - before, start + period + after
                self.runs[start, period] = end
                found.append((start, period))
                # The other squares of this run merge into it.
                i = max(i, int(np.searchsorted(keys, period * n + end, "right")))
        for start, period in {*found, *growing}:
            end = self.runs[start, period]
            np.maximum(reach[start:end], end, out=reach[start:end])


def periodic_runs(words: np.ndarray, periods: int = 4, least_words: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run of at least ``periods`` of its smallest
    periods and ``least_words`` words, by start and then period."""
    if periods < FEWEST_PERIODS:
        raise ValueError(f"runs of fewer than {FEWEST_PERIODS} periods can be missed")
    catcher = SquareCatcher()
    for first in range(0, len(words), STEP_WORDS):
        catcher.append(words[first:first + STEP_WORDS])
    return [(start, end - start, period) for (start, period), end in sorted(catcher.runs.items())
            if end - start >= max(least_words, periods * period)]


def _scan(text: str, periods: int, least_words: int) -> tuple[list[tuple[int, int, int]], str]:
    words = text.encode().split()
    number: dict[bytes, int] = {}
    numbers = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    runs = periodic_runs(numbers, periods, least_words)
    if runs:
        inside = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            inside[start + period] += 1
            inside[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(inside[:-1]) == 0)]
    return runs, b" ".join(words).decode()


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", periods: int = 4,
                  least_words: int = 6) -> DataFrame:
    """(id_col, runs, collapsed) of every row: the runs of its whole text as
    (start, length, period) in words, by start and then period, and the text
    with one period of each run left, its words joined by single spaces.

    NULL and empty texts have no runs and an empty text. Repeated rows are
    handled each on its own, and other columns are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            rows = [_scan(t.as_py() or "", periods, least_words) for t in batch.column(1)]
            runs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in found] for found, _ in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, run_type),
                                              pa.array([text for _, text in rows], pa.string())],
                                             ["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return given.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
