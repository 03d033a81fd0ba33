"""Fill-in-the-middle examples: a text cut at two places, with its middle moved to the end.

One match of a whole text against a repeated unit keeps the end of every
repetition, so the number of units and both cuts come from that match without a
loop over the units.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.llm.tables import read

# A unit is a word with the white space before it; white space at the end of a text is a unit of its own.
UNITS = regex.compile(r"([ \t-\r]*+[^ \t-\r]++|[ \t-\r]++)*+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def cut(text: str, first: int, second: int) -> tuple[int, int, int]:
    """The number ``n`` of units of ``text`` and the ends of ``first`` and of ``second`` units, both modulo ``n + 1``."""
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    low, high = sorted((first % len(ends), second % len(ends)))
    return len(ends) - 1, ends[low], ends[high]


def drawn(seed: int, place: int) -> Column:
    """The ``place``-th (from 0) 32-bit number that ``seed`` and ``doc_id`` draw."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(digest.substr(8 * place + 1, 8), 16, 10).cast("long")


def infilling_examples(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs`` (``doc_id``, ``text``).

    About ``percent`` of the texts are cut into prefix, middle and suffix, and
    ``suffix_first`` percent of those have the form ``spm`` (suffix, prefix,
    middle), the others ``psm``.  All other texts are ``plain``: they stay as
    they are and have null for the lengths of their parts, as do empty texts and
    texts that hold one of the marks.  ``n`` counts the units of the whole text,
    lengths count code points.  The draw depends on ``seed`` and ``doc_id``
    alone: repeated rows give equal rows, and null ids share one draw.  A null
    text counts as empty.
    """
    @F.pandas_udf("n long, low long, high long")
    def cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(*row) for row in zip(texts, first, second)], columns=["n", "low", "high"])

    text = F.col("text")
    form = (F.when((text == "") | text.rlike(MARK) | (drawn(seed, 2) % 100 >= percent), "plain")
            .when(drawn(seed, 3) % 100 < suffix_first, "spm").otherwise("psm"))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "text", form.alias("form"), cuts("text", drawn(seed, 0), drawn(seed, 1)).alias("cut")))
    low, high = F.col("cut.low").cast("int"), F.col("cut.high").cast("int")
    prefix, middle, suffix = text.substr(F.lit(1), low), text.substr(low + 1, high - low), text.substr(high + 1, F.length("text"))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return rows.select("doc_id", F.col("cut.n").alias("n"), "form", F.when(moved, F.col("cut.low")).alias("prefix_chars"),
                       F.when(moved, F.col("cut.high") - F.col("cut.low")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` of that ``form`` was made."""
    part = F.split(output, MARK, -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))


def infilled_documents(spark: SparkSession, location: str) -> DataFrame:
    """The fill-in-the-middle example of every document, with digests of the example and of the text rebuilt from it."""
    return (infilling_examples(read(spark, location, "documents"))
            .withColumn("output_sha256", F.sha2("output", 256))
            .withColumn("restored_sha256", F.sha2(restored(F.col("output"), F.col("form")), 256)).drop("output"))
