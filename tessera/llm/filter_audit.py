"""How document filters interact: what each removes in every order of applying them.

One pass of a byte transducer measures a text. Two tables drive it: each byte
belongs to a class, and the state (inside a word or not) and the class give the
next state and what to emit: a word's start or end, a capital, a symbol, the
start of a code point. Words go into a hash table whose hits are verified byte
by byte, so the number of distinct words is exact.

A document then is only a set of failed filters. Documents are counted per
part and set, and every order of the filters is evaluated on those counts.

Words are runs of characters other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Conditions on the measurements under which a document fails, by filter letter.
FILTERS: dict[str, str] = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
}
#: Fails where the same text stands under a smaller id.
COPY_FILTER = "E"
MEASURES = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")

WHITE, CAPITAL, SYMBOL, CONTINUED, OTHER = range(5)
GAP, WORD = range(2)
WORD_STARTS, WORD_ENDS, IS_CAPITAL, IS_SYMBOL, CHAR_STARTS = (1 << i for i in range(5))
CLASS_OF = np.full(256, OTHER, np.uint8)
CLASS_OF[list(b" \t\n\x0b\x0c\r")] = WHITE
CLASS_OF[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = CAPITAL
CLASS_OF[list(b"#$%&*|")] = SYMBOL
CLASS_OF[0x80:0xC0] = CONTINUED
#: The next state by class: white space leads out of a word and all else into one, from either state.
NEXT_STATE = np.array([GAP, WORD, WORD, WORD, WORD], np.uint8)
#: What is emitted, by state and class.
EMITTED = np.array([
    [CHAR_STARTS, WORD_STARTS | IS_CAPITAL | CHAR_STARTS, WORD_STARTS | IS_SYMBOL | CHAR_STARTS, WORD_STARTS, WORD_STARTS | CHAR_STARTS],
    [WORD_ENDS | CHAR_STARTS, IS_CAPITAL | CHAR_STARTS, IS_SYMBOL | CHAR_STARTS, 0, CHAR_STARTS],
], np.uint8)
#: Texts are measured together up to this many bytes; a longer one is measured alone.
GROUP_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _distinct_words(raw: bytes, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which of the spans are the first in the table of their word and owner."""
    n, sizes = len(starts), ends - starts
    codes = np.frombuffer(raw + bytes(8), np.uint8)
    loads = np.ndarray(len(raw) + 1, "<u8", buffer=codes, strides=(1,))
    # A word's first and last eight bytes; words of up to 16 have no others.
    kept = np.uint64(64) - np.uint64(8) * np.minimum(sizes, 8).astype(np.uint64)
    head = loads[starts] << kept
    tail = loads[np.maximum(ends - 8, starts)] << kept
    inner = np.zeros(n, np.uint64)
    for i in np.flatnonzero(sizes > 16):
        inner[i] = hash(raw[starts[i]:ends[i]]) & 0xFFFFFFFFFFFFFFFF
    key = head * _MIX ^ (tail + owner.astype(np.uint64)) * (_MIX << np.uint64(1) | np.uint64(1)) ^ inner ^ sizes.astype(np.uint64)
    key = (key ^ (key >> np.uint64(32))) * _MIX
    bits = max(int(2 * n).bit_length(), 1)
    place = (key >> np.uint64(64 - bits)).astype(np.int64)
    table = np.full(1 << bits, -1, np.int64)
    first = np.zeros(n, bool)
    waiting = np.arange(n)
    while len(waiting):
        free = table[place[waiting]] < 0
        table[place[waiting[free]]] = waiting[free]
        there = table[place[waiting]]
        first[waiting[there == waiting]] = True
        same = (head[there] == head[waiting]) & (tail[there] == tail[waiting]) & (sizes[there] == sizes[waiting]) \
            & (owner[there] == owner[waiting]) & (inner[there] == inner[waiting])
        for i in np.flatnonzero(same & (sizes[waiting] > 16) & (there != waiting)):
            a, b = there[i], waiting[i]
            same[i] = raw[starts[a]:ends[a]] == raw[starts[b]:ends[b]]
        waiting = waiting[~same]
        place[waiting] = (place[waiting] + 1) & (len(table) - 1)
    return first


def measure_texts(texts: list[bytes]) -> np.ndarray:
    """One row of MEASURES for each text in UTF-8."""
    # The line feed behind each text ends its last word.
    raw = b"\n".join([*texts, b""])
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    classes = CLASS_OF[np.frombuffer(raw, np.uint8)]
    states = np.full(len(classes), GAP, np.uint8)
    states[1:] = NEXT_STATE[classes[:-1]]
    emitted = EMITTED[states, classes]
    starts, ends = np.flatnonzero(emitted & WORD_STARTS), np.flatnonzero(emitted & WORD_ENDS)
    owner = np.searchsorted(bounds, starts, "right") - 1
    first = _distinct_words(raw, starts, ends, owner)

    def counted(event: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(emitted & event), bounds))

    n = len(texts)
    return np.stack([np.bincount(owner, minlength=n), np.bincount(owner[first], minlength=n), counted(IS_CAPITAL),
                     counted(CHAR_STARTS) - 1, counted(IS_SYMBOL)], axis=1)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns but the text, and MEASURES of the whole text; NULL measures 0."""
    others = docs.drop(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows, held = [], [np.empty((0, len(MEASURES)), np.int64)], 0
            for text in batch.column(0):
                texts.append((text.as_py() or "").encode())
                held += len(texts[-1])
                if held > GROUP_BYTES:
                    rows.append(measure_texts(texts))
                    texts, held = [], 0
            rows.append(measure_texts(texts))
            columns = [pa.array(c) for c in np.concatenate(rows).astype(np.int64).T]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], [*batch.schema.names[1:], *MEASURES])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema] + [f"{m} bigint" for m in MEASURES]
    return docs.select(text_col, *others.columns).mapInArrow(scan, ", ".join(kinds))


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """(part, fails, n, n_good, n_toxic): documents of each part by the letters of
    the filters that they fail, all of them and those labelled good or toxic.

    NULL texts count as empty and NULL parts as the empty string. Of equal texts
    the one with the smallest id is the original; rows that repeat an id too are
    copies of it, and a row without id is an original only where none has one.
    Of repeated labels one is enough. Columns with other names play no part.
    """
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    letters = [F.when(F.expr(test), F.lit(letter)).otherwise(F.lit("")) for letter, test in FILTERS.items()]
    measured = measure(given.withColumn("digest", F.sha2("text", 256))).select(
        "id", "part", "digest", F.concat(*letters).alias("fails"))
    judged = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    measured = measured.join(judged, "id", "left").fillna(False, ["good", "toxic"])
    # Copies are counted before they meet, so a text that fills the corpus is a few rows here.
    counted = measured.groupBy("digest", "part", "fails", "good", "toxic").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    by_id = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    originals = F.when(F.row_number().over(by_id) == 1, 1).otherwise(0)
    kinds = F.array(F.struct(F.col("fails"), F.col("original").cast("bigint").alias("n")),
                    F.struct(F.concat("fails", F.lit(COPY_FILTER)).alias("fails"), (F.col("n") - F.col("original")).alias("n")))
    rows = counted.withColumn("original", originals).select("part", "good", "toxic", F.inline(kinds)).where("n > 0")
    return rows.groupBy("part", "fails").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"),
                                             F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("n_toxic"))


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """What every filter does at its place in every order, from :func:`failure_counts`:
    one row per part, filter_order and step, and for each the documents kept
    after it, removed by it (and how many of those are good or toxic), failing
    it but removed earlier (redundant), and failing no other (unique_fails).
    shapley is what the step's filter removes over all orders together."""
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
             .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("gone", F.expr("translate(substring(filter_order, 1, step - 1), fails, '') <> substring(filter_order, 1, step - 1)"))
             .withColumn("failing", F.expr("instr(fails, letter) > 0")))

    def total(test: Column, of: str = "n") -> Column:
        return F.sum(F.when(test, F.col(of)).otherwise(0))

    gone, failing = F.col("gone"), F.col("failing")
    rows = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total(~gone & ~failing).alias("kept"), total(~gone & failing).alias("removed"), total(gone & failing).alias("redundant"),
        total(F.col("fails") == F.col("letter")).alias("unique_fails"), total(~gone & failing, "n_good").alias("good_lost"),
        total(~gone & failing, "n_toxic").alias("toxic_lost"))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five filters in all 120 orders, per language of the documents."""
    counts = failure_counts(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return audit_orders(counts, "".join(FILTERS) + COPY_FILTER)
