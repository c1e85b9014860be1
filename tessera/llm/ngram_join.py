"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Shingles have one global order, that of their hashes, and every step works on
fragments of it:

1. Documents with equal shingle sets form a class; classes are joined.
2. Two sets that are similar enough differ in few shingles. With more fragments
   than that, at least one fragment is equal in both. So classes are candidates
   only where a fragment's content is the same, which random passages, even
   frequent ones, do not cause.
3. For the candidates' shingles, fragment by fragment, those of only one class
   are counted and summed per class. They bound what the class can share.
4. A pair's overlap is counted in each fragment and summed.

Groups of many near copies are not paired with each other throughout: first
each class is compared with the most typical one that it shares a fragment
with. Only pairs that these links leave in different groups are compared then,
so no link between groups is missed. They meet in their rarer fragments: two
sets that share k fragments still share one when each leaves out its k - 1 most
frequent. Two that were compared with the same typical class share at most what
the smaller overlap with it allows, and shingles that it lacks. Where the first
is too little, they meet only in a shingle of the second kind, which few have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.shingles import mix, shingles
from tessera.operators.components import connected_components
from tessera.session import stage
from tessera.sources.tables import read_table

#: Set fingerprints that a task remembers, to send a repeated text's signatures once.
REMEMBERED = 1_000_000
#: Shingles in a fragment whose unique ones are counted in one task.
FRAGMENT_SHINGLES = 2_000_000
#: Overlaps are counted in fragments of fewer than about twice as many shingles.
COUNTED_SHINGLES = 256
#: Rarer signatures that each one is sent with, to report a pair once and not in each.
RARER = 8


def most_different(percent: int, sizes):
    """In how many elements two sets can differ whose sizes add up to ``sizes``
    and whose similarity is at least ``percent``."""
    return (100 - percent) * sizes // (100 + percent)


def size_bands(percent: int, size: int) -> Iterator[tuple[int, int]]:
    """(largest size, fragments) of each band in which a set of ``size`` may have
    an equal or larger partner, or is the larger one itself. A pair meets in
    the band of its larger set."""
    low, high = 0, 6
    while low * percent < 100 * size:
        if size <= high:
            most = most_different(percent, 2 * high)
            yield high, most + 1 + most // 8
        low, high = high, high * 17 // 10


def fragment_of(hashes: np.ndarray, fragments: int) -> np.ndarray:
    """Which of equal ranges of the global order each shingle lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)


def signatures(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Numbers of which any two similar sets share some, and how many at least.

    They stand for the contents of each fragment that is not empty. Where a set
    fills so few fragments that all could differ, its first shingles in the
    global order are added: two such sets share one of those.
    """
    found, shared = [], len(hashes)
    spread = mix(hashes)
    for high, fragments in size_bands(percent, len(hashes)):
        place = fragment_of(hashes, fragments)
        starts = np.flatnonzero(np.diff(place, prepend=np.uint64(fragments)))
        salt = np.uint64(high << 32)
        found.append(mix(np.add.reduceat(spread, starts) ^ mix(place[starts] + salt)))
        equal = len(starts) - most_different(percent, len(hashes) + min(high, 100 * len(hashes) // percent))
        shared = min(shared, max(equal, 1))
        if equal < 1:
            prefix = len(hashes) - -(-percent * len(hashes) // 100) + 1
            found.append(mix(hashes[:prefix] ^ mix(np.full(1, salt + np.uint64(1 << 31)))))
    return np.unique(np.concatenate([hashes[:0], *found])), shared


def _profile(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, n, f1, f2, shared, signatures) of every row of (id, text): the size
    and fingerprint of its shingle set, how many signatures it shares with any
    similar one, and those signatures, at least once per task for equal sets."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple] = set()
        for batch in batches:
            keys, signed = [], []
            for text in batch.column("text"):
                found = shingles(text.as_py() or "", words)
                key = len(found), int(found.sum().view(np.int64)), int(mix(found).sum().view(np.int64))
                own, shared = signatures(found, percent)
                keys.append((*key, shared))
                signed.append(own[:0] if key in seen else own)
                if len(seen) >= REMEMBERED:
                    seen.clear()
                seen.add(key)
            offsets = np.cumsum([0, *map(len, signed)]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.uint64), *signed]).view(np.int64)
            columns = zip(*keys, strict=True) if keys else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in columns),
                 pa.ListArray.from_arrays(offsets, pa.array(values))], ["id", "n", "f1", "f2", "shared", "signatures"])

    return docs.mapInArrow(scan, f"id {docs.schema['id'].dataType.simpleString()}, n bigint, f1 bigint, f2 bigint, "
                                 "shared bigint, signatures array<bigint>")


def _cuts(percent: int, size: int) -> range:
    """The levels at which a set of ``size`` is compared with similar ones; a
    pair meets at the level of its larger set, as :func:`_level` tells it."""
    def level(n: int) -> int:
        return max(1, (n // COUNTED_SHINGLES).bit_length())
    return range(level(size), level(100 * size // percent) + 1)


def _level(size: Column) -> Column:
    return F.length(F.bin(F.floor(size / COUNTED_SHINGLES)))


def _parts(docs: DataFrame, words: int, cuts: Callable[[int], Iterable[tuple[int, int]]]) -> DataFrame:
    """(id, level, fragment, hashes): the shingles of every row, fragment by
    fragment, for each (level, fragments) that ``cuts`` gives for their number."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                found = shingles(text.as_py() or "", words)
                for level, fragments in cuts(len(found)):
                    place = fragment_of(found, fragments)
                    starts = np.flatnonzero(np.diff(place, prepend=np.uint64(fragments)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array([i] * len(starts), pa.int64())),
                         pa.array([level] * len(starts), pa.int32()), pa.array(place[starts].astype(np.int32)),
                         pa.ListArray.from_arrays(np.append(starts, len(found)).astype(np.int32),
                                                  pa.array(found.view(np.int64)))],
                        ["id", "level", "fragment", "hashes"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"id {kind}, level int, fragment int, hashes array<bigint>")


def _unique_counts(parts: DataFrame) -> DataFrame:
    """(id, n_unique): how many of its shingles no other row of ``parts`` has."""

    def count(table: pa.Table) -> pa.Table:
        lists = table.column("hashes").combine_chunks()
        values, rows = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        _, first, times = np.unique(values, return_index=True, return_counts=True)
        alone = np.bincount(rows[first[times == 1]], minlength=len(lists))
        return pa.table({"id": table.column("id"), "alone": pa.array(alone, pa.int64())})

    kind = parts.schema["id"].dataType.simpleString()
    return (parts.groupBy("fragment").applyInArrow(count, f"id {kind}, alone bigint")
            .groupBy("id").agg(F.sum("alone").alias("n_unique")))


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two candidates can be similar enough, of which each shares at
    most the shingles that are not unique to it."""
    return F.expr(f"{100 + percent} * least({a}.n - {a}.n_unique, {b}.n - {b}.n_unique) >= {percent} * ({a}.n + {b}.n)")


def _overlaps(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """``pairs`` (src, dst, sizes, level) with the number of ``shared`` shingles,
    counted per fragment and summed; pairs without any fragment in common are left out."""
    src = parts.select(F.col("id").alias("src"), "level", "fragment", F.col("hashes").alias("_s"))
    dst = parts.select(F.col("id").alias("dst"), "level", "fragment", F.col("hashes").alias("_d"))
    return (pairs.join(dst, ["dst", "level"]).join(src, ["src", "level", "fragment"])
            .groupBy("src", "dst", "sizes", "level").agg(F.sum(F.size(F.array_intersect("_s", "_d"))).alias("shared")))


def _links(overlaps: DataFrame, percent: int) -> DataFrame:
    """The (src, dst) of ``overlaps`` that are similar enough."""
    return overlaps.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("src", "dst")


def _beyond(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """(src, dst, shingle): the shingles of each dst that its src lacks."""
    src = parts.select(F.col("id").alias("src"), "level", "fragment", F.col("hashes").alias("_s"))
    dst = parts.select(F.col("id").alias("dst"), "level", "fragment", F.col("hashes").alias("_d"))
    lacking = F.when(F.col("_s").isNull(), F.col("_d")).otherwise(F.array_except("_d", "_s"))
    return (pairs.join(dst, ["dst", "level"]).join(src, ["src", "level", "fragment"], "left")
            .select("src", "dst", F.explode(lacking).alias("shingle")))


def _pair(a: str, b: str) -> list[Column]:
    """Two classes as a row for :func:`_overlaps`."""
    return [F.least(f"{a}.id", f"{b}.id").alias("src"), F.greatest(f"{a}.id", f"{b}.id").alias("dst"),
            (F.col(f"{a}.n") + F.col(f"{b}.n")).alias("sizes"), _level(F.greatest(f"{a}.n", f"{b}.n")).alias("level")]


def _pairs_beyond(compared: DataFrame, labels: DataFrame, sizes: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes in different groups that were ``compared`` with the same
    one and share a shingle that it lacks."""
    named = (compared.join(sizes.withColumnRenamed("id", "dst"), "dst")
             .join(labels.select(F.col("id").alias("dst"), F.col("component").alias("_own")), "dst", "left")
             .join(labels.select(F.col("id").alias("src"), F.col("component").alias("_main")), "src", "left")
             .withColumn("label", F.coalesce("_own", "dst"))
             .withColumn("outside", F.col("label") != F.coalesce("_main", "src")))
    # Only where someone is outside the group of the typical class can labels differ.
    several = named.where("outside").select("src").distinct()
    named = stage(named.join(several, "src", "left_semi"), "near_duplicates")
    beyond = stage(_beyond(named.select("src", "dst", "level"), parts)
                   .join(named.select("src", "dst", "n", "n_unique", "label", "outside"), ["src", "dst"])
                   .withColumnRenamed("src", "typical").withColumnRenamed("dst", "id"), "near_duplicates")
    return (beyond.where("outside").alias("a").join(beyond.alias("b"), ["typical", "shingle"])
            .where((F.col("a.label") != F.col("b.label")) & _possible("a", "b", percent)).select(*_pair("a", "b")))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(id_col, n_shingles, component_id) for every row.

    Two documents are linked when their sets of distinct shingles of ``words``
    words have a Jaccard similarity of at least ``percent`` hundredths;
    component_id is the smallest id that links reach. NULL texts and texts
    without words have no shingles and are linked with nothing. Ids identify
    documents: rows with equal ids must be copies of each other.
    """
    spark = docs.sparkSession
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profile = stage(_profile(given, words, percent), "near_duplicates")
    same_set = ["n", "f1", "f2"]
    classes = stage(profile.where("n > 0").groupBy(*same_set).agg(F.min("id").alias("class_id")), "near_duplicates")
    members = stage(profile.drop("signatures").join(classes, same_set, "left")
                    .select("id", "n", "shared", F.coalesce("class_id", "id").alias("class_id")), "near_duplicates")

    signed = profile.select("id", F.explode("signatures").alias("signature"))
    repeated = stage(signed.groupBy("signature").agg(F.count("*").alias("_n")).where("_n > 1").select("signature"),
                     "near_duplicates")
    # Written on its own, so that the shuffled signatures are gone before the next joins.
    met = stage(signed.join(repeated, "signature"), "near_duplicates")
    met = stage(met.join(members.distinct(), "id")
                .select("signature", F.col("class_id").alias("id"), "n", "shared").distinct(), "near_duplicates")
    several = met.groupBy("signature").agg(F.min("id").alias("_a"), F.max("id").alias("_b")).where("_a < _b")
    met = stage(met.join(several.select("signature"), "signature"), "near_duplicates")

    # A frequent passage can fill a fragment or two, but not as many as a similar set shares.
    candidates = stage(met.groupBy("id", "n", "shared").agg(F.count("*").alias("_n")).where("_n >= shared")
                       .select("id", "n"), "near_duplicates")
    total = candidates.agg(F.sum("n")).first()[0] or 0
    fragments = 16 + total // FRAGMENT_SHINGLES
    texts = given.join(candidates.select("id"), "id", "left_semi").dropDuplicates(["id"])
    unique = stage(_unique_counts(_parts(texts, words, lambda n: [(0, fragments)])), "near_duplicates")
    # What a set shares with another is at most what is not unique to it.
    met = stage(met.join(unique, "id").where(100 * (F.col("n") - F.col("n_unique")) >= percent * F.col("n")),
                "near_duplicates")
    texts = given.join(met.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    parts = stage(_parts(texts, words, lambda n: [(c, 1 << (c - 1)) for c in _cuts(percent, n)]), "near_duplicates")

    # The class with the fewest unique shingles is the most typical of those that meet.
    member = F.struct("n_unique", "id", "n")
    typical = stage(met.groupBy("signature").agg(F.min(member).alias("t")), "near_duplicates")
    first = (met.alias("m").join(typical.select("signature", "t.*").alias("t"), "signature")
             .where((F.col("m.id") != F.col("t.id")) & _possible("m", "t", percent))
             .groupBy(F.col("m.id").alias("dst"), F.col("m.n").alias("_n"))
             .agg(F.min(F.struct("t.n_unique", "t.id", "t.n")).alias("t"))
             .select(F.col("t.id").alias("src"), "dst", (F.col("t.n") + F.col("_n")).alias("sizes"),
                     _level(F.greatest("t.n", "_n")).alias("level")))
    compared = stage(_overlaps(first, parts), "near_duplicates")
    links = _links(compared, percent)

    labels = stage(connected_components(spark, links).withColumnRenamed("node", "id"), "near_duplicates")
    frequency = met.groupBy("signature").agg(F.count("*").alias("_f"))
    own = Window.partitionBy("id")
    by_rarity = own.orderBy("_f", "signature")
    rarer = (met.join(frequency, "signature")
             .select("*", F.row_number().over(by_rarity).alias("_place"), F.count("*").over(own).alias("_all"),
                     F.collect_list("signature").over(by_rarity.rowsBetween(-RARER, -1)).alias("rarer"))
             .where("_place <= _all - shared + 1").drop("_f", "_place", "_all"))
    typical = compared.select(F.col("dst").alias("id"), F.col("src").alias("typical"), F.col("shared").alias("with_typical"))
    labelled = stage(rarer.join(labels, "id", "left").withColumn("label", F.coalesce("component", "id"))
                     .drop("component", "shared").join(typical, "id", "left"), "near_duplicates")
    main = stage(labelled.groupBy("signature").agg(F.min(F.struct("n_unique", "id", "label")).alias("t"))
                 .select("signature", F.col("t.label").alias("main")), "near_duplicates")
    # A pair across groups has an end outside its signature's main group.
    outside = labelled.join(main, "signature").where("label != main").drop("main")
    # Below this, classes with the same typical one must share a shingle that it lacks.
    enough = (F.coalesce(F.col("a.typical") != F.col("b.typical"), F.lit(True))
              | ((100 + percent) * F.least("a.with_typical", "b.with_typical") >= percent * (F.col("a.n") + F.col("b.n"))))
    across = (outside.alias("a").join(labelled.alias("b"), "signature")
              .where((F.col("a.label") != F.col("b.label")) & _possible("a", "b", percent) & enough
                     & ~F.arrays_overlap("a.rarer", "b.rarer")).select(*_pair("a", "b")))
    across = across.union(_pairs_beyond(compared, labels, met.select("id", "n", "n_unique").distinct(), parts, percent))
    links = links.unionByName(_links(_overlaps(stage(across.distinct(), "near_duplicates"), parts), percent))

    groups = connected_components(spark, links).select(F.col("node").alias("class_id"), "component")
    return (members.join(stage(groups, "near_duplicates"), "class_id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "class_id").alias("component_id")))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words at
    a similarity of at least 0.85."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), words=4, percent=85)
