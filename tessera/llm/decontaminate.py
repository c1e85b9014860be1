"""Benchmark passages in documents, found by shared q-grams and alignment.

A passage is any stretch of 64 characters of a benchmark text, or all of a
shorter one. Where a document holds a passage with at most k edits, it shares
at least (length - q + 1 - k * q) of the passage's q-grams, all within k
diagonals of each other. So a document is scanned once against a bitmap of the
benchmark's q-grams; stretches with too few of them are left; in the others
shared q-grams are counted per benchmark text, and then per overlapping diagonal
band; and where enough lie close together, a banded alignment verifies each
passage that can hold them. No passage within the edit budget is missed.

Indentation, rules and tables share the same few q-grams everywhere. Matches are
therefore listed for one bounded stretch at a time.

Letters are compared without case, and any white space counts as a space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.sources.tables import read_table

Q = 8
PASSAGE = 64
#: One edit is allowed for this many characters of a passage.
CHARS_PER_EDIT = 16
#: Shorter benchmark texts hold no whole q-gram and are not searched for.
SHORTEST = Q
#: Longer benchmark texts are indexed in segments, which overlap by a passage.
SEGMENT = 1024
#: Matches that are listed at once, more only where a single stretch has them.
MATCHES = 1 << 16
#: Benchmark characters that are searched for in one scan of the documents.
BLOCK_CHARS = 2_000_000
#: Stands for what lies before and after a text.
OUTSIDE = np.iinfo(np.uint32).max
#: The q-grams that a passage shares start at most this far apart.
REACH = PASSAGE + PASSAGE // CHARS_PER_EDIT - Q
#: Passages that are aligned at once.
ALIGNED = 4096
#: Bits of the bitmap's size, at least, and places in it for each benchmark q-gram.
_BITS, _PLACES = 20, 8
_MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def _folds() -> np.ndarray:
    """For each code point of the first plane the one it is compared as."""
    folded = [" " if chr(c).isspace() else chr(c).lower() for c in range(0x10000)]
    return np.array([ord(f) if len(f) == 1 else c for c, f in enumerate(folded)], dtype=np.uint32)


def _codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(codes < 0x10000, _folds()[np.minimum(codes, 0xFFFF)], codes)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A number for each run of eight characters, from their low bytes."""
    low = codes.astype(np.uint8)
    if len(low) < Q:
        return np.empty(0, np.uint64)
    return np.ndarray(len(low) - Q + 1, dtype="<u8", buffer=low, strides=(1,))


def _places(grams: np.ndarray, size: int) -> np.ndarray:
    """For each q-gram its place in a bitmap of that size, a power of two."""
    return (grams * _MIX) >> np.uint64(65 - size.bit_length())


def _stretches(place: np.ndarray, matches: np.ndarray, reach: int) -> Iterator[slice]:
    """Slices of ascending places with about MATCHES matches each, so that all
    places within ``reach`` of one lie together in some slice."""
    total, start, end = np.cumsum(matches), 0, 0
    while end < len(place):
        before = total[start - 1] if start else 0
        end = max(np.searchsorted(total, before + MATCHES, "right"), np.searchsorted(place, place[start] + 2 * reach, "right"))
        yield slice(start, end)
        if end < len(place):
            start = np.searchsorted(place, place[end] - reach)


@dataclass(frozen=True)
class PassageIndex:
    """Some benchmark texts in segments, the length of their passages, and their q-grams in order."""

    items: list
    owners: np.ndarray
    #: The letters of all segments, and where each one's start.
    letters: np.ndarray
    text_starts: np.ndarray
    lengths: np.ndarray
    last_starts: np.ndarray
    grams: np.ndarray
    gram_items: np.ndarray
    gram_offsets: np.ndarray
    #: Where the matches of another q-gram or segment start, and the q-gram there.
    runs: np.ndarray
    run_grams: np.ndarray
    bitmap: np.ndarray

    def find(self, text: str) -> list[tuple]:
        """(item, start, end, edits) for each benchmark text with a passage in ``text``:
        the stretch its passages cover, and the fewest edits of one."""
        codes = _codes(text)
        grams = _grams(codes)
        if not len(grams) or not self.items:
            return []
        shared = self.bitmap[_places(grams, len(self.bitmap))]
        before = np.concatenate([[0], np.cumsum(shared, dtype=np.int32)])
        dense = np.zeros(len(grams), dtype=bool)
        for length in np.unique(self.lengths).tolist():
            edits, span = length // CHARS_PER_EDIT, min(length + length // CHARS_PER_EDIT - Q + 1, len(grams))
            for start in np.flatnonzero(before[span:] - before[:-span] >= _least_shared(length, edits)):
                dense[start:start + span] = True
        at = np.flatnonzero(dense & shared)
        low, high = (np.searchsorted(self.run_grams, grams[at], side) for side in ("left", "right"))
        at, low, times = at[high > low], low[high > low], (high - low)[high > low]
        found: dict[int, tuple] = {}
        for own in _stretches(at, times, REACH):
            for candidates in self._candidates(*self._per_segment(at[own], low[own], times[own])):
                self._verify(codes, *candidates, found)
        return [(self.items[i], *where) for i, where in sorted(found.items())]

    def _per_segment(self, at: np.ndarray, low: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(run, place in the text) of q-grams that lie close to enough others of
        the same segment, by segment and place."""
        run, at = _spread(low, times), np.repeat(at, times)
        segment = self.gram_items[self.runs[run]]
        order = np.lexsort((at, segment))
        run, at, segment = run[order], at[order], segment[order]
        length = self.lengths[segment]
        edits = length // CHARS_PER_EDIT
        place = segment * (at.max(initial=0) + REACH + 1) + at
        end = np.searchsorted(place, place + length + edits - Q, "right")
        first = np.flatnonzero(end - np.arange(len(place)) >= _least_shared(length, edits))
        near = np.zeros(len(place) + 1, dtype=np.int64)
        np.add.at(near, first, 1)
        np.add.at(near, end[first], -1)
        near = np.cumsum(near[:-1]) > 0
        return run[near], at[near]

    def _candidates(self, run: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The segments, starts in them and first diagonals of the passages to align."""
        ends = np.append(self.runs[1:], len(self.grams))
        times = ends[run] - self.runs[run]
        place = self.gram_items[self.runs[run]] * (at.max(initial=0) + REACH + 1) + at
        for own in _stretches(place, times, REACH):
            entry = _spread(self.runs[run[own]], times[own])
            yield self._in_bands(self.gram_items[entry], self.gram_offsets[entry], np.repeat(at[own], times[own]))

    def _in_bands(self, item: np.ndarray, offset: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Every diagonal lies in two bands, each two steps wide and one step from the next.
        band = (at - offset) // (self.lengths[item] // CHARS_PER_EDIT + 1)
        keys = np.concatenate([band, band - 1]) * len(self.text_starts) + np.tile(item, 2)
        at, offset = np.tile(at, 2), np.tile(offset, 2)
        order = np.lexsort((at, keys))
        keys, at, offset = keys[order], at[order], offset[order]
        # A q-gram of the text counts once in a band, however often the segment has it there.
        new = np.append(True, (keys[1:] != keys[:-1]) | (at[1:] != at[:-1]))[:len(keys)]
        each, number = np.flatnonzero(new), np.cumsum(new) - 1
        item = keys[each] % len(self.text_starts)
        length = self.lengths[item]
        edits = length // CHARS_PER_EDIT
        # The first q-gram that a passage shares has the others right behind it in its band.
        last = np.arange(len(each)) + _least_shared(length, edits) - 1
        there = each[np.minimum(last, len(each) - 1)]
        enough = (last < len(each)) & (keys[there] == keys[each]) & (at[there] - at[each] <= length + edits - Q)
        first, width = enough[number], SEGMENT + 1
        keys, offset = np.divmod(np.unique(keys[first] * width + offset[first]), width)
        item = keys % len(self.text_starts)
        # At most k * q of the passage's q-grams before it are lost; the q-gram before it in the band has its own starts.
        low = np.maximum(offset - Q * (self.lengths[item] // CHARS_PER_EDIT), 0)
        low[1:] = np.where(keys[1:] == keys[:-1], np.maximum(low[1:], offset[:-1] + 1), low[1:])
        times = np.maximum(np.minimum(offset, self.last_starts[item]) - low + 1, 0)
        start, (band, item) = _spread(low, times), np.divmod(np.repeat(keys, times), len(self.text_starts))
        return item, start, band * (self.lengths[item] // CHARS_PER_EDIT + 1) + start

    def _verify(self, codes: np.ndarray, item: np.ndarray, start: np.ndarray, diagonal: np.ndarray, found: dict) -> None:
        """Align passages, and add to ``found`` where each benchmark text's lie and the fewest edits."""
        lengths = self.lengths[item]
        for length in np.unique(lengths).tolist():
            edits, every = length // CHARS_PER_EDIT, np.flatnonzero(lengths == length)
            for own in np.split(every, range(ALIGNED, len(every), ALIGNED)):
                patterns = self.letters[(self.text_starts[item[own]] + start[own])[:, None] + np.arange(length)]
                least, ends = banded_edits(patterns, codes, diagonal[own], edits)
                hit = np.flatnonzero(least <= edits)
                hit = hit[np.argsort(self.owners[item[own[hit]]], kind="stable")]
                owners, at = np.unique(self.owners[item[own[hit]]], return_index=True)
                if len(hit):
                    least, ends = least[hit], ends[hit]
                    for i, a, b, c in zip(owners.tolist(), np.minimum.reduceat(ends, at).tolist(),
                                          np.maximum.reduceat(ends, at).tolist(), np.minimum.reduceat(least, at).tolist(), strict=True):
                        a = max(a - length, 0)
                        before = found.get(i, (a, b, c))
                        found[i] = min(a, before[0]), max(b, before[1]), min(c, before[2])


def _spread(low: np.ndarray, times: np.ndarray) -> np.ndarray:
    """low, low + 1, ... for each of ``low``, as many as ``times`` says."""
    return np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())


def _least_shared(length, edits):
    """Q-grams that a passage keeps at least when it is edited so often."""
    return length - Q + 1 - Q * edits


def banded_edits(patterns: np.ndarray, codes: np.ndarray, diagonal: np.ndarray, edits: int) -> tuple:
    """For each pattern the fewest edits to a stretch of ``codes`` that starts on
    one of 2 * (edits + 1) diagonals from ``diagonal`` on, and where it ends.
    edits + 1 stands for any larger number."""
    n, length = patterns.shape
    starts, width = 2 * (edits + 1), 2 * (edits + 1) + 2 * edits
    least, ends = np.full(n, edits + 1), np.zeros(n, dtype=np.int64)
    # Patterns stand side by side. Line c of step i is the text position diagonal + i + c - edits.
    place = diagonal + np.arange(-edits, length + width - edits)[:, None]
    met = np.where((place >= 0) & (place < len(codes)), codes[np.clip(place, 0, len(codes) - 1)], OUTSIDE)
    line, letters = np.arange(width)[:, None], np.ascontiguousarray(patterns.T)
    own, cost = np.arange(n), np.full((width, n), edits + 1, dtype=np.int8)
    cost[(line >= edits) & (line < edits + starts) & (place[:width] >= 0) & (place[:width] <= len(codes))] = 0
    for i in range(length):
        best = cost + (met[i:i + width] != letters[i])
        np.minimum(best[:-1], cost[1:] + 1, out=best[:-1])
        for c in range(1, width):
            np.minimum(best[c], best[c - 1] + 1, out=best[c])
        cost = best
        if i % 8 == 7:
            # Patterns that already need too many edits are left.
            near = cost.min(axis=0) <= edits
            own, cost, met, letters = own[near], cost[:, near], met[:, near], letters[:, near]
    ended = diagonal[own] + length + line - edits
    cost[(ended < 0) | (ended > len(codes))] = edits + 1
    where, every = cost.argmin(axis=0), np.arange(len(own))
    least[own], ends[own] = np.minimum(cost[where, every], edits + 1), ended[where, every]
    return least, ends


def index_passages(rows: list[tuple]) -> PassageIndex:
    """Index (item, text) rows; texts under eight characters are left out."""
    items, owners, texts = [], [], []
    for item, text in rows:
        codes = _codes(text or "")
        if len(codes) >= SHORTEST:
            starts = range(0, max(len(codes) - PASSAGE, 0) + 1, SEGMENT - PASSAGE + 1)
            texts += [codes[a:a + SEGMENT] for a in starts]
            owners += [len(items)] * len(starts)
            items.append(item)
    per_text = [_grams(t) for t in texts]
    sizes = [len(g) for g in per_text]
    grams = np.concatenate([np.empty(0, np.uint64), *per_text])
    order = np.argsort(grams, kind="stable")
    bitmap = np.zeros(1 << max(_BITS, (_PLACES * len(grams)).bit_length()), dtype=bool)
    bitmap[_places(grams, len(bitmap))] = True
    lengths = np.array([min(len(t), PASSAGE) for t in texts], dtype=np.int64)
    last_starts = np.array([len(t) for t in texts], dtype=np.int64) - lengths
    grams, segments = grams[order], np.repeat(np.arange(len(texts)), sizes)[order]
    runs = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]) | (segments[1:] != segments[:-1]))[:len(grams)])
    return PassageIndex(items, np.array(owners, dtype=np.int64), np.concatenate([np.empty(0, np.uint32), *texts]),
                        np.cumsum([0, *map(len, texts)])[:-1], lengths, last_starts, grams, segments,
                        np.concatenate([np.empty(0, np.int64), *map(np.arange, sizes)])[order], runs, grams[runs], bitmap)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[PassageIndex]:
    """Indexes of bounded size that hold all benchmark texts together."""
    chars = benchmark.agg(F.sum(F.length(text_col))).first()[0] or 0
    n = math.ceil(chars / BLOCK_CHARS)
    for i in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64(item_col, text_col), F.lit(n)) == i).select(item_col, text_col)
        yield index_passages(sorted((tuple(r) for r in rows.collect()), key=lambda r: (r[0] is None, r)))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id_col, item_col, start, end, edits) for each row of ``docs`` and each
    benchmark text of which it holds a passage of 64 characters (or all of a
    shorter text) with at most one edit per 16 characters.

    start and end are the stretch of the document, in code points, to within
    the edits. Benchmark texts under 16 characters are found where they are
    copied exactly, and those under eight are not searched for. NULL and empty
    texts hold nothing. Repeated rows are reported each, and so are benchmark
    texts that are equal. An empty benchmark or table gives no rows. Documents
    are scanned once for every two million benchmark characters.
    """
    spark = docs.sparkSession
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, start bigint, end bigint, edits bigint"
    item_type = to_arrow_type(benchmark.schema[item_col].dataType)
    found = spark.createDataFrame([], schema)
    for block in _blocks(benchmark, item_col, item_text_col):
        sent = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            own = sent.value
            for batch in batches:
                rows = [(i, *hit) for i, text in enumerate(batch.column(1)) for hit in own.find(text.as_py() or "")]
                row, item, start, end, edits = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(item, item_type),
                     *(pa.array(x, pa.int64()) for x in (start, end, edits))], ["id", "item", "start", "end", "edits"])

        found = found.unionByName(docs.select(id_col, text_col).mapInArrow(scan, schema))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "start", "end", "edits")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark text of which a document holds a passage."""
    return find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
