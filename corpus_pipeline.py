"""From raw documents to token ids for training, in five written stages.

Each stage takes what the one before it kept and returns documents; the last
returns their token ids. Run it with :func:`run`, or stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import read_spec, round_trip
from tessera.llm.decontaminate import find_passages
from tessera.llm.language import UNDETERMINED, predict_language, train_language_model
from tessera.llm.ngram_join import near_duplicate_groups
from tessera.llm.pii import personal_spans, redact
from tessera.session import stage
from tessera.sources.tables import read_table

#: Below this score a text resembles none of the learned languages.
LEAST_SCORE = 0.05


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled ones teach.
    Without any label nothing can be judged, and all stay."""
    model = train_language_model(docs)
    if not model.languages:
        return docs
    judged = predict_language(docs.select("*", F.struct("*").alias("_given")), model)
    return judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select("_given.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates,
    and every document without words or id."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark text."""
    found = stage(find_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "benchmarks")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by their kind; every document stays,
    and its number of characters follows the text."""
    found = personal_spans(docs.select(F.struct("*").alias("_given"), "text"))
    masked = found.select("_given.*", redact(F.col("text"), F.col("spans")).alias("_masked"))
    changed = {"text": F.col("_masked"), "n_chars": F.length("_masked")}
    return masked.select(*[changed[f.name].cast(f.dataType).alias(f.name) if f.name in changed else f.name for f in docs.schema])


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token ids, their number, and whether they decode to the same text."""
    text = F.coalesce("text", F.lit(""))
    done = docs.select("doc_id", text.alias("text"), round_trip(F.col("text"), read_spec()).alias("done"))
    return done.select("doc_id", "done.ids", F.size("done.ids").alias("n_tokens"), (F.col("done.decoded") == F.col("text")).alias("lossless"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("personal_data", masked_personal_data),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
