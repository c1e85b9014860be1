"""Language identification with a string kernel.

Two texts are compared by the character n-grams of one to three letters that
both hold, whatever their counts: the blended-spectrum presence kernel. A
bounded sample of labelled texts trains the model. Some of them are landmarks;
the kernel between landmarks gives Nyström features for all the others, and a
kernel ridge regression per language, one against the rest, is solved on those.

Texts are scored in batches: one matrix product gives their kernel values with
all landmarks, a second one the languages' scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Presence vectors have this many places, which n-grams share by their hash.
PLACES = 1 << 14
LONGEST_GRAM = 3
UNDETERMINED = "und"
#: Texts scored in one product: their presence rows take 4 MB.
SCORED_AT_ONCE = 64


def presence(text: str) -> np.ndarray:
    """Which hashed character n-grams a whole text holds, as 0 and 1; case
    does not matter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    found = np.zeros(PLACES, dtype=np.float32)
    grams = np.zeros(len(codes), dtype=np.uint32)
    for n in range(LONGEST_GRAM):
        if len(codes) <= n:
            break
        grams = grams[:len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n + 1)
        found[(grams * np.uint32(0x9E3779B1)) >> np.uint32(18)] = 1
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Landmarks (unit presence rows) and, per language, weights on the kernel values."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """One row per text and one column per language, near 1 for its own and 0 for others."""
        return _kernel(np.stack([presence(t) for t in texts]), self.landmarks) @ self.weights


def _kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    return (rows @ landmarks.T) / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit(texts: list[str], labels: list[str], landmarks_per_language: int = 40, ridge: float = 0.1) -> LanguageModel:
    """Train on labelled texts; the first ones of each language are its landmarks."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((1, PLACES), np.float32), np.zeros((1, 0), np.float32))
    rows, own = np.stack([presence(t) for t in texts]), np.array(labels)
    chosen = np.concatenate([np.flatnonzero(own == x)[:landmarks_per_language] for x in languages])
    landmarks = rows[chosen] / np.sqrt(np.maximum(rows[chosen].sum(axis=1, keepdims=True), 1))
    among = (landmarks @ landmarks.T).astype(np.float64)
    values, vectors = np.linalg.eigh(among)
    kept = values > 1e-6 * values.max()
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = _kernel(rows, landmarks) @ to_features
    targets = (own[:, None] == np.array(languages)).astype(np.float64)
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets)
    return LanguageModel(languages, landmarks, (to_features @ solved).astype(np.float32))


def train_language_model(labelled: DataFrame, per_language: int = 250, max_chars: int = 20_000,
                         id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on at most ``per_language`` rows of each language of ``labelled``,
    the first by a hash of their id among those of 1 to ``max_chars`` characters.
    Rows without language or text are not used; without any, no language is learned."""
    sized = (labelled.where(F.length(text_col).between(1, max_chars) & F.col(lang_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("place")))
    order = Window.partitionBy("lang").orderBy("place", "id")
    # Only ids are ranked; the texts of the chosen rows are fetched afterwards.
    ids = [r["id"] for r in sized.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).collect()]
    rows = (labelled.where(F.col(id_col).isin(ids) & F.length(text_col).between(1, max_chars)
                           & F.col(lang_col).isNotNull())
            .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("place"))
            .collect())
    rows.sort(key=lambda r: (r["place"], r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, which replace columns of those names.

    The score, 0 to 1, is the best language's regression value. A text that is
    NULL or has no letter is 'und' with score 0, as is every text when no
    language was learned. Equal scores go to the first language by name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = sent.value
        for batch in batches:
            names, scores = [UNDETERMINED] * len(batch), np.zeros(len(batch))
            for start in range(0, len(batch), SCORED_AT_ONCE):
                part = {start + i: t for i, t in enumerate(batch[start:start + SCORED_AT_ONCE].to_pylist())
                        if t and own.languages and any(map(str.isalpha, t))}
                if part:
                    found = own.scores(list(part.values()))
                    for i, best, value in zip(part, found.argmax(axis=1), found.max(axis=1), strict=True):
                        names[i], scores[i] = own.languages[best], min(max(float(value), 0.0), 1.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "_found")]
    found = docs.select(*kept, predict(F.col(text_col)).alias("_found"))
    return found.select(*kept, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept from training: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, base_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return predict_language(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")
