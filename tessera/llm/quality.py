"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one integer whose bits say which rules the document fails. Policies are
versioned sets of rules: applying one is a bitwise AND, and its ablations (what
each rule alone holds back) are counts over the same integers. Neither reads
a text again.

Words are runs of characters other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import stage
from tessera.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")

#: Conditions under which a document fails, by rule name. A rule's bit is its
#: place here: add new ones at the end, and never reorder them.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A document passes when it fails none of ``rules``."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(bit_of(r) for r in self.rules)


def bit_of(rule: str) -> int:
    """The ledger bit of a rule."""
    return 1 << list(RULES).index(rule)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
PROSE = Policy("prose", 1, tuple(RULES))


def _measures_of(text: str) -> tuple[int, ...]:
    raw = text.encode()
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in raw.split(b"\n") if line.strip()]
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (len(words), len(text) - without(WHITE_SPACE), without(SYMBOLS), len(lines),
            len(lines) - len(set(lines)), repeated, without(CAPITALS))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col and the measurements of every row's whole text; NULL measures 0.

    Characters are code points. n_lines counts lines with a word, n_dup_lines
    those equal to an earlier one, and n_repeat_words the words inside windows
    of three words that the text holds at least twice.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_measures_of(t.as_py() or "") for t in batch.column(1)]
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(MEASURES))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *MEASURES])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"id {kind}", *(f"{m} bigint" for m in MEASURES)])
    return docs.select(id_col, text_col).mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements and ``failures``, the bits of the rules that each row
    fails. It is written once; policies and ablations read it from there."""
    bits = [F.when(F.expr(test), F.lit(bit_of(rule))).otherwise(F.lit(0)) for rule, test in RULES.items()]
    return stage(measure(docs, id_col, text_col).withColumn("failures", sum(bits[1:], bits[0]).cast("bigint")),
                 "rule_ledger")


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: how many rows fail it, and how many fail only it,
    which is what the policy would gain without the rule. No rows count 0."""
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    counts = [F.struct(F.lit(rule).alias("rule"),
                       F.count_if(failed.bitwiseAND(F.lit(bit_of(rule))) != 0).alias("n_failed"),
                       F.count_if(failed == bit_of(rule)).alias("n_only")) for rule in policy.rules]
    return (ledger.agg(F.array(*counts).alias("_c")).select(F.explode("_c").alias("_r"))
            .select(F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), "_r.*"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict of the prose policy on every document, with its measurements."""
    ledger = rule_ledger(read_table(spark, base_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(PROSE)).alias("kept"), "failures")


def quality_rule_ablations(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each rule of the prose policy holds back over all documents."""
    return ablations(rule_ledger(read_table(spark, base_dir, "documents")), PROSE)
