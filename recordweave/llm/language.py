"""Language identification in two steps: the family first, then the closely related languages within it.

A whole text becomes a profile of hashed letter trigrams.  A multinomial model
chooses the family; one linear support vector machine for each pair of languages
of that family then votes.  Models are fitted by Spark on a sample of labelled
documents and applied as two small matrices inside Arrow-batched tasks.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.llm.tables import read

BUCKETS = 2048
# The fit reads about so many labelled documents of each language, drawn by a hash of doc_id.
TRAINING_DOCUMENTS = 1000
UNDETERMINED = "und"

# Language families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}

_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def profile(text: str | None) -> np.ndarray:
    """Unit vector of square-rooted counts of the hashed byte trigrams of the letters of ``text``."""
    letters = b" ".join((text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split())
    a = np.frombuffer(b" " + letters + b"  ", np.uint8).astype(np.uint32)
    codes = (a[:-2] << 16 | a[1:-1] << 8 | a[2:]) * np.uint32(2654435761) >> np.uint32(21)
    found = np.sqrt(np.bincount(codes, minlength=BUCKETS).astype(np.float32))
    return found / np.linalg.norm(found)


class LanguageModel(NamedTuple):
    """Weights (one row per family, or per pair of languages) and intercepts."""

    families: list[list[str]]
    family_weights: np.ndarray
    family_intercepts: np.ndarray
    pairs: list[tuple[str, str]]
    pair_weights: np.ndarray
    pair_intercepts: np.ndarray

    def predict(self, texts: pd.Series) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure both steps are of it, from 0 to 1."""
        x = np.stack([profile(t) for t in texts])
        raw = x @ self.family_weights.T + self.family_intercepts
        chance = np.exp(raw - raw.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        votes = 1 / (1 + np.exp(-4 * (x @ self.pair_weights.T + self.pair_intercepts)))
        names, scores = [], np.zeros(len(x))
        for i, family in enumerate(chance.argmax(axis=1)):
            members = self.families[family]
            share = dict.fromkeys(members, 0.0)
            for (a, b), vote in zip(self.pairs, votes[i]):
                if a in share:
                    share[a] += 1 - vote
                    share[b] += vote
            names.append(max(members, key=lambda m: share[m]))
            scores[i] = chance[i, family] * (share[names[-1]] / (len(members) - 1) if len(members) > 1 else 1)
        return names, scores


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of every fit: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_languages(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Fit both steps on rows of ``doc_id, text, lang`` that are not held out; None if there are none."""
    known = docs.select("doc_id", "text", "lang").filter(
        ~held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in docs.filter(~held_out() & F.col("lang").isNotNull()).groupBy("lang").count().collect()}
    if not counts:
        return None
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, training_documents / n)])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < rate[F.col("lang")]

    @F.pandas_udf("array<float>")
    def profiles(texts: pd.Series) -> pd.Series:
        return pd.Series([profile(t) for t in texts])

    family_of = {lang: name for name, langs in FAMILIES.items() for lang in langs}
    grouped: dict[str, list[str]] = {}
    for lang in sorted(counts):
        grouped.setdefault(family_of.get(lang, lang), []).append(lang)
    families = list(grouped.values())
    number = F.create_map(*[F.lit(x) for i, langs in enumerate(families) for lang in langs for x in (lang, float(i))])
    rows = known.filter(drawn).select("lang", number[F.col("lang")].alias("label"), array_to_vector(profiles("text")).alias("features"))
    # The fits pass over these few rows many times, so they sit in no more parts than can run at once.
    rows = rows.repartition(docs.sparkSession.sparkContext.defaultParallelism).persist()
    weights, intercepts = np.zeros((len(families), BUCKETS)), np.zeros(len(families))
    if len(families) > 1 and not rows.isEmpty():
        model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=20, standardization=False).fit(rows)
        weights[:model.numClasses], intercepts[:model.numClasses] = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    pairs, vectors = [], []
    for a, b in (pair for langs in families for pair in combinations(langs, 2)):
        two = rows.filter(F.col("lang").isin(a, b)).withColumn("label", (F.col("lang") == b).cast("double"))
        if two.select("label").distinct().count() == 2:
            machine = LinearSVC(regParam=1e-4, maxIter=20, standardization=False).fit(two)
            pairs.append((a, b))
            vectors.append(np.append(machine.coefficients.toArray(), machine.intercept))
    rows.unpersist()
    machines = np.array(vectors).reshape(len(pairs), BUCKETS + 1)
    return LanguageModel(families, weights, intercepts, pairs, machines[:, :-1], machines[:, -1])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with a column ``language`` (struct of ``lang_pred`` and ``score``) from each whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when there was nothing to learn from.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        # A few hundred profiles at a time keep the matrices small.
        parts = [pd.DataFrame(dict(zip(("lang_pred", "score"), model.predict(texts[i:i + 500]))))
                 for i in range(0, len(texts), 500)]
        return pd.concat(parts, ignore_index=True)

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn("language", unknown)
    found = docs.withColumn("language", predict.asNondeterministic()(F.coalesce("text", F.lit(""))))
    return found.withColumn("language", F.when(F.col("text").rlike(r"\p{L}"), F.col("language")).otherwise(unknown))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read(spark, location, "documents")
    found = identify(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score")
