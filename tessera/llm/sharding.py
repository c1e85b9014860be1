"""Byte-balanced shards by histogram sort.

Rows are ordered by (text hash, id), so equal texts lie side by side. The
driver proposes boundaries of that order, one distributed pass counts the
exact rows and bytes between them, and ranges that are still too heavy get new
boundaries inside, until none is. Only those counts reach the driver. Then the
shard splitters are known exactly, and so is each range's place in its shard:
one exchange by range numbers the rows, and no task sorts a whole shard.

A range is cut inside one text hash only where the copies of one text weigh more
than a shard may be off; smaller groups of copies stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import stage
from tessera.sources.tables import read_table

#: Boundaries proposed at first, and inside each range that is too heavy.
FIRST_PROBES = 8192
PROBES = 64
_KEY = np.dtype([("hash", "<i8"), ("id", "<i8")])
_LEAST = np.iinfo(np.int64).min


def _ranges_of(bounds: np.ndarray, keys: pa.RecordBatch) -> np.ndarray:
    """For each key the number of bounds at or below it."""
    own = np.empty(keys.num_rows, _KEY)
    own["hash"], own["id"] = keys.column("hash").to_numpy(), keys.column("id").to_numpy()
    return np.searchsorted(bounds, own, "right")


def _count(keys: DataFrame, bounds: np.ndarray) -> list:
    """Rows, bytes and extreme keys of each range that has rows, in order."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("hash", "ascending"), ("id", "ascending")])
            part = _ranges_of(bounds, batch)
            hashes, ids, size = (batch.column(c).to_numpy() for c in ("hash", "id", "size"))
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            ends = np.append(starts[1:], len(part)) - 1
            if len(starts):
                yield pa.RecordBatch.from_pydict({
                    "part": part[starts], "n": ends - starts + 1, "size": np.add.reduceat(size, starts),
                    "h0": hashes[starts], "i0": ids[starts], "h1": hashes[ends], "i1": ids[ends]})

    found = keys.mapInArrow(scan, "part bigint, n bigint, size bigint, h0 bigint, i0 bigint, h1 bigint, i1 bigint")
    return (found.groupBy("part")
            .agg(F.sum("n").alias("n"), F.sum("size").alias("size"), F.min(F.struct("h0", "i0")).alias("first"),
                 F.max(F.struct("h1", "i1")).alias("last"))
            .orderBy("part").collect())


def _inside(first, last, probes: int) -> list[tuple[int, int]]:
    """Boundaries that cut the keys from ``first`` to ``last`` evenly: between
    hashes, or between ids where only one hash is left."""
    (low, low_id), (high, high_id) = first, last
    one_hash = low == high
    if one_hash:
        low, high = low_id, high_id
    steps = {low + (high - low) * k // probes for k in range(1, probes)} | {high}
    steps.discard(low)
    return [(first[0], s) if one_hash else (s, _LEAST) for s in steps]


def _balanced_ranges(keys: DataFrame, share: float, group_share: float) -> tuple[np.ndarray, list]:
    """Boundaries and exact counts of ranges that hold at most ``share`` of all
    bytes each, or one key, or all rows of one hash with at most ``group_share``."""
    bounds, counted = np.empty(0, _KEY), []
    proposed = _inside((_LEAST, 0), (-_LEAST - 1, 0), FIRST_PROBES)
    while proposed:
        bounds = np.unique(np.array([*bounds.tolist(), *proposed], _KEY))
        counted = _count(keys, bounds)
        total = sum(c["size"] for c in counted)
        # A range between bounds p - 1 and p is part of a group if either lies inside one hash.
        in_group = np.concatenate([[False], bounds["id"] != _LEAST, [False]])
        proposed = []
        for c in counted:
            whole = c["first"].h0 == c["last"].h1 and not in_group[c["part"]:c["part"] + 2].any()
            if c["first"] != c["last"] and c["size"] > total * (group_share if whole else share):
                proposed += _inside(c["first"], c["last"], PROBES)
    return bounds, counted


def byte_shards(docs: DataFrame, shards: int = 24, tolerance: float = 0.005, id_col: str = "doc_id",
                text_col: str = "text", row_overhead: int = 8, group_tolerance: float = 0.02) -> DataFrame:
    """(id_col, size, text_crc32, shard, slot) of every row.

    size is the text's UTF-8 length plus ``row_overhead``. Shards hold nearly
    equal sizes: each splitter lies within ``tolerance`` of a shard's share of
    its ideal place, or at the next edge of a larger row or group. Rows with
    equal texts share a shard unless together they hold more than
    ``group_tolerance`` of a shard's share. slot numbers a
    shard's rows from 0 without gaps. NULL texts have no bytes, and NULL ids
    sort first. An empty table gives no rows.
    """
    content = F.encode(F.coalesce(text_col, F.lit("")), "UTF-8")
    keys = stage(docs.select(
        F.col(id_col).alias("given"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(_LEAST)).alias("id"),
        F.xxhash64(text_col).alias("hash"), F.crc32(content).alias("text_crc32"),
        (F.octet_length(content) + row_overhead).cast("bigint").alias("size")), "byte_shards")
    bounds, counted = _balanced_ranges(keys.select("hash", "id", "size"), tolerance / shards, group_tolerance / shards)

    # Each range goes to the shard in whose share of all bytes its middle lies.
    total, bytes_before, rows_before = sum(c["size"] for c in counted), 0, 0
    place: dict[int, tuple[int, int]] = {}
    shard_starts: dict[int, int] = {}
    for c in counted:
        shard = min(shards - 1, (2 * bytes_before + c["size"]) * shards // (2 * total))
        place[c["part"]] = shard, rows_before - shard_starts.setdefault(shard, rows_before)
        bytes_before, rows_before = bytes_before + c["size"], rows_before + c["n"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = _ranges_of(bounds, batch)
            shard, start = zip(*map(place.__getitem__, part.tolist()), strict=True) if len(part) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(part, pa.int64()), pa.array(shard, pa.int32()), pa.array(start, pa.int64())],
                [*batch.schema.names, "part", "shard", "start"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keys.schema)
    placed = keys.mapInArrow(assign, f"{fields}, part bigint, shard int, start bigint")
    in_range = F.row_number().over(Window.partitionBy("part").orderBy("hash", "id"))
    return placed.select(F.col("given").alias(id_col), "size", "text_crc32", "shard",
                         (F.col("start") + in_range - 1).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    placed = byte_shards(read_table(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
