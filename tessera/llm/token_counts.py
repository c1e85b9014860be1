"""Token counts of documents without their token ids.

A pre-token always gives the same number of tokens, and most documents repeat
a common stock of pre-tokens. So the corpus's distinct pre-tokens are counted
once each, and a document's total is its pre-token frequencies joined to those
counts and summed.

The most frequent pre-tokens, a fixed number of short strings, are joined from
a broadcast table inside the scan; only the rare rest is shuffled. Frequent
keys therefore never meet in one task, and the exchanged rows are few.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import Tokenizer, read_spec, tokenizer
from tessera.session import stage
from tessera.sources.tables import read_table

#: Pre-tokens in the broadcast table at most, and the longest of them in characters.
BROADCAST_PIECES = 200_000
BROADCAST_CHARS = 40
#: Distinct words that a task holds before it hands on their counts.
HELD_WORDS = 300_000


def _word_pieces(own: Tokenizer, word: str) -> list[str]:
    """Pre-tokens of a word as :meth:`Tokenizer.words` cuts them, its space put back."""
    return own.pre_tokens(" " + word)


def piece_frequencies(docs: DataFrame, spec: str, text_col: str = "text") -> DataFrame:
    """(piece, freq): how often each distinct pre-token occurs in all texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, words, pieces = tokenizer(spec), Counter(), Counter()

        def found() -> pa.RecordBatch:
            for word, n in words.items():
                for piece in _word_pieces(own, word):
                    pieces[piece] += n
            out = pa.RecordBatch.from_pydict({"piece": pa.array(list(pieces), pa.string()),
                                              "freq": pa.array(list(pieces.values()), pa.int64())})
            words.clear()
            pieces.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                first, rest = own.cut(text.as_py() or "")
                pieces.update(first)
                words.update(rest)
                if len(words) > HELD_WORDS:
                    yield found()
        yield found()

    parts = docs.select(text_col).mapInArrow(scan, "piece string, freq bigint")
    return parts.groupBy("piece").agg(F.sum("freq").alias("freq"))


def count_pieces(pieces: DataFrame, spec: str) -> DataFrame:
    """``pieces`` (piece, freq) with the number of tokens that each piece gives."""

    @F.arrow_udf("int")
    def tokens_of(values: pa.Array) -> pa.Array:
        encode = tokenizer(spec).encode_piece
        return pa.array([len(encode(v.as_py())) for v in values], pa.int32())

    return pieces.select("piece", "freq", tokens_of("piece").alias("n"))


def common_pieces(counted: DataFrame) -> dict[str, int]:
    """Tokens of the most frequent short pieces, at most BROADCAST_PIECES of them.

    The least frequency comes from a histogram over its logarithm, so that only
    the chosen pieces reach the driver, however many partitions there are.
    """
    short = counted.where(F.length("piece") <= BROADCAST_CHARS).withColumn("level", F.floor(8 * F.log2("freq")))
    least, total = None, 0
    for row in sorted(short.groupBy("level").count().collect(), reverse=True):
        total += row["count"]
        if total > BROADCAST_PIECES:
            break
        least = row["level"]
    chosen = short.where(F.lit(False) if least is None else F.col("level") >= least)
    return {r["piece"]: r["n"] for r in chosen.select("piece", "n").collect()}


def count_tokens(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """(id_col, n_bytes, n_tokens, over_limit) for every row.

    n_bytes is the text's length in UTF-8, and over_limit tells whether it has
    more than ``limit`` tokens. NULL counts as empty text: no bytes, no tokens.
    Rows with equal ids are counted separately; other columns are left out.
    """
    counted = stage(count_pieces(piece_frequencies(docs, spec, text_col), spec), "token_counts")
    table = docs.sparkSession.sparkContext.broadcast(common_pieces(counted))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = tokenizer(spec), table.value
        # Of words: the tokens of their common pieces, and their rare pieces if any.
        tokens: dict[str, int] = {}
        rare: dict[str, list[str]] = {}
        for batch in batches:
            totals, pieces, freqs = [], [], []
            for text in batch.column("text"):
                first, words = own.cut(text.as_py() or "")
                if len(tokens) > HELD_WORDS:
                    tokens.clear()
                    rare.clear()
                distinct = set(words)
                for word in distinct.difference(tokens):
                    parts = _word_pieces(own, word)
                    tokens[word] = sum(known.get(p, 0) for p in parts)
                    if missing := [p for p in parts if p not in known]:
                        rare[word] = missing
                left = Counter(p for p in first if p not in known)
                if seldom := distinct & rare.keys():
                    left.update(chain.from_iterable(rare[w] for w in words if w in seldom))
                totals.append(sum(map(tokens.__getitem__, words)) + sum(known.get(p, 0) for p in first))
                pieces.append(list(left))
                freqs.append(list(left.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(totals, pa.int64()),
                 pa.array(pieces, pa.list_(pa.string())), pa.array(freqs, pa.list_(pa.int64()))],
                ["id", "n_bytes", "common", "pieces", "freqs"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"))
    schema = f"id {given.schema['id'].dataType.simpleString()}, n_bytes bigint, common bigint, " \
             "pieces array<string>, freqs array<bigint>"
    # Written, so that the row numbers stay what they are.
    rows = stage(given.mapInArrow(scan, schema).withColumn("row", F.monotonically_increasing_id()), "token_counts")
    seldom = rows.select("row", F.explode(F.arrays_zip("pieces", "freqs")).alias("p"))
    sums = (seldom.select("row", F.col("p.pieces").alias("piece"), F.col("p.freqs").alias("times"))
            .join(counted.select("piece", "n"), "piece")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("seldom")))
    total = F.col("common") + F.coalesce("seldom", F.lit(0))
    return (rows.select("row", "id", "n_bytes", "common").join(sums, "row", "left")
            .select(F.col("id").alias(id_col), "n_bytes", total.alias("n_tokens"),
                    (total > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds 512 tokens."""
    return count_tokens(read_table(spark, base_dir, "documents"), read_spec())
