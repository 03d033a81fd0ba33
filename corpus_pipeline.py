"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept and returns those that
it keeps, with the same columns; the last returns the pieces of the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.llm import language, mixing, near_duplicates, packing, pseudonyms
from recordweave.llm.tables import checked, read
from recordweave.session import cut_lineage, run_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the predicted language to ``lang``; documents without any language go."""
    found = language.identify(docs, language.fit_languages(docs))
    return (found.filter(F.col("language.lang_pred") != language.UNDETERMINED)
            .withColumn("lang", F.col("language.lang_pred")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group.

    What goes is found on ids alone, so texts need not move.  Rows that repeat a
    row's ``doc_id`` and text go too; rows without a ``doc_id`` stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs.filter(F.col("doc_id").isNotNull()))
    ids = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("rows"))
    ids = cut_lineage(ids.filter("doc_id <> component_id OR rows > 1"))
    found, repeated = checked(ids.select("doc_id")), checked(ids.filter("doc_id = component_id").select("doc_id"))
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(found, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.pseudonymised(docs, key="recordweave")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come in their target proportions."""
    mix = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).filter("copies > 0")
    return (docs.join(mix.withColumnRenamed("doc_id", "mixed_id"), F.col("doc_id") == F.col("mixed_id"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences for training."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written before the next reads it."""
    docs, folder = read(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
