"""Keywords: the words that set each document apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.reports import top_k_per_group
from tessera.operators.sizing import broadcast_if_small
from tessera.session import stage
from tessera.sources.tables import read_table

#: Letters, combining marks and numbers of any script, and the underscore.
WORD = r"[\p{L}\p{M}\p{N}_]+"


def document_keywords(docs: DataFrame, k: int = 10) -> DataFrame:
    """(doc_id, rank, word, tf, df, score) of each document's ``k`` best words.

    The score is tf * ln(n / df): a word's occurrences in the document, times
    how rare documents with it are among the n that have a text. Words are
    lower-cased; ties go to the smaller word.
    """
    # Texts move once, as they are; their words are counted where each document is.
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").repartition("doc_id")
    words = texts.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    counts = stage(words.groupBy("doc_id", F.lower("word").alias("word")).agg(F.count("*").alias("tf")), "document_words")
    # Most words are in one document only, so the others are few enough to send to every task.
    shared = stage(counts.groupBy("word").agg(F.count("*").alias("df")).where("df > 1"), "shared_words")
    n_docs = docs.where(F.col("text").isNotNull()).count()
    scored = (counts.join(broadcast_if_small(shared, shared.count()), "word", "left")
              .withColumn("df", F.coalesce("df", F.lit(1).cast("bigint")))
              .withColumn("score", F.col("tf") * F.log(F.lit(n_docs) / F.col("df"))))
    return (top_k_per_group(scored, "doc_id", [F.round("score", 9).desc(), F.col("word").asc()], k)
            .select("doc_id", "rank", "word", "tf", "df", "score"))


def document_keywords_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best keywords of every stored document."""
    return document_keywords(read_table(spark, base_dir, "documents"))


DOCUMENT_KEYWORDS_SQL = r"""
WITH words AS (
  SELECT doc_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{N}_]+'))) AS word FROM documents),
tf AS (SELECT doc_id, word, count(*)::BIGINT AS tf FROM words GROUP BY doc_id, word),
df AS (SELECT word, count(*)::BIGINT AS df FROM tf GROUP BY word),
scored AS (SELECT *, tf * ln((SELECT count(text) FROM documents) / df) AS score FROM tf JOIN df USING (word))
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, word)::INT AS rank, word, tf, df, score
FROM scored QUALIFY rank <= 10"""
