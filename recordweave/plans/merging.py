"""One record for each person: records entered twice under two pidms are merged in every source table.

Records are linked where their match score says that they are likely the same
person and their names or SSNs agree.  A chain of links may connect records that
contradict each other; such a chain is taken apart, so that no merged person has
two SSNs or two birth days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.operators.groups import connected_groups
from recordweave.operators.history import latest
from recordweave.plans.links import born_alike, identity_tokens, match_candidates, match_profile, scored_pairs
from recordweave.plans.members import cohort_members, current_names
from recordweave.plans.parts import bio_record
from recordweave.session import cut_lineage
from recordweave.sources.schemas import PERSON_TABLES, RECORDED_AT
from recordweave.sources.tables import SourceTables

# Tables whose rows are numbered within a person (and kind): the number is given anew for merged persons.
NUMBERED = {"visa_history": ("seq_no", []), "account_charges": ("tran_number", []),
            "addresses": ("seqno", ["atyp_code"]), "phones": ("seqno", ["tele_code"])}


def _only(column: str) -> Column:
    """The value of ``column`` in a group if the group has just one."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def without_contradictions(linked: DataFrame) -> DataFrame:
    """``pidm`` and ``person`` for ``linked`` (``pidm``, ``component``, ``ssn``, ``birth_day``).

    Records with one ``person`` never differ in a known SSN or birth day.  A
    component without contradictions is one person.  Otherwise records with the
    same SSN and birth day are one; a record that lacks one of the two joins
    them if just one such person fits; all others stay on their own.
    """
    whole = linked.groupBy("component").agg(
        ((F.count_distinct("ssn") <= 1) & (F.count_distinct("birth_day") <= 1)).alias("agrees"))
    full = linked.filter(F.col("ssn").isNotNull() & F.col("birth_day").isNotNull())
    by_ssn = full.groupBy("component", "ssn").agg(_only("birth_day").alias("its_day"), F.lit(True).alias("ssn_known"))
    by_day = full.groupBy("component", "birth_day").agg(_only("ssn").alias("its_ssn"), F.lit(True).alias("day_known"))
    rows = linked.join(whole, "component").join(by_ssn, ["component", "ssn"], "left").join(by_day, ["component", "birth_day"], "left")
    ssn, day = F.coalesce("ssn", "its_ssn"), F.coalesce("birth_day", "its_day")
    # A record with an SSN alone (or a birth day alone) that no full record shares goes with its like.
    placed = (ssn.isNotNull() & day.isNotNull()) | (F.col("ssn").isNotNull() & F.col("ssn_known").isNull()) \
        | (F.col("birth_day").isNotNull() & F.col("day_known").isNull())
    person = F.when(F.col("agrees"), F.struct(F.lit(None).cast("string").alias("ssn"), F.lit(None).cast("date").alias("day"), F.lit(None).cast("long").alias("alone"))) \
        .otherwise(F.struct(F.when(placed, ssn).alias("ssn"), F.when(placed, day).alias("day"), F.when(~placed, F.col("pidm")).alias("alone")))
    return rows.select("pidm", F.struct("component", person.alias("identity")).alias("person"))


def same_persons(t: SourceTables) -> DataFrame:
    """``pidm`` and ``kept_pidm`` of every record that is merged with another, the kept ones included.

    The kept pidm is the smallest one of a current study member, else the smallest.
    """
    # Written step by step: one plan of all steps would be very large.
    profile, tokens, near = (cut_lineage(x) for x in (match_profile(t), identity_tokens(t), born_alike(t)))
    scored = scored_pairs(cut_lineage(match_candidates(t, tokens, profile, near, likely_only=True)), profile)
    likely = scored.filter(F.col("likely_same") & ((F.col("name_distance") <= 1) | F.col("shared_ssn")))
    links = cut_lineage(likely.select(F.col("pidm_a").alias("src"), F.col("pidm_b").alias("dst")))
    linked = (connected_groups(links)
              .withColumnRenamed("node", "pidm").join(profile, "pidm", "left").select("pidm", "component", "ssn", "birth_day"))
    members = cohort_members(t).select("pidm", F.lit(True).alias("member"))
    persons = without_contradictions(linked).join(members, "pidm", "left")
    kept = persons.groupBy("person").agg(F.min_by("pidm", F.struct(F.col("member").isNull(), "pidm")).alias("kept_pidm"),
                                         F.count(F.lit(1)).alias("records")).filter(F.col("records") > 1)
    return cut_lineage(persons.join(kept, "person").select("pidm", "kept_pidm"))


def _moved(df: DataFrame, name: str) -> DataFrame:
    """The rows of table ``name`` of merged persons (with ``kept_pidm``), made one person's rows."""
    columns = [c for c in df.columns if c != "kept_pidm"]
    recorded = F.col(RECORDED_AT[name])
    own = df.withColumn("old_pidm", F.col("pidm")).withColumn("pidm", F.col("kept_pidm"))
    if name in NUMBERED:
        number, kind = NUMBERED[name]
        # Re-sent copies of a row keep one number.
        order = Window.partitionBy("pidm", *kind).orderBy(recorded.asc_nulls_first(), "old_pidm", number)
        return own.withColumn(number, F.dense_rank().over(order).cast("long")).select(columns)
    if name == "person_names":
        current = F.col("change_ind").isNull()
        order = Window.partitionBy("pidm", current).orderBy(recorded.desc_nulls_last(), F.col("old_pidm") != F.col("pidm"), "old_pidm")
        return own.withColumn("change_ind", F.when(current & (F.row_number().over(order) > 1), "N").otherwise(F.col("change_ind"))).select(columns)
    if name == "person_bio":
        # The value recorded last of each field, so that one record fills the gaps of another.
        newest = F.struct(recorded, -F.col("old_pidm"))
        return own.groupBy("pidm").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in columns if c != "pidm"]).select(columns)
    if name == "student_terms":
        return latest(own, ["pidm", "term_code_eff"], [recorded.desc_nulls_last(), F.col("old_pidm") != F.col("pidm"), "old_pidm"]).select(columns)
    if name == "study_cohort":
        return latest(own, ["pidm"], [F.col("study_id").isNull(), F.col("old_pidm") != F.col("pidm"), "old_pidm"]).select(columns)
    return own.select(columns).distinct()


def merged_tables(t: SourceTables, persons: DataFrame) -> SourceTables:
    """The source tables with the records of ``persons`` (see :func:`same_persons`) under their kept pidm.

    A merged person has one current name, the others being superseded; one
    demographics row with the value recorded last of each field; one student
    record a term; and one place in the cohort.  Addresses, phones, visas and
    transactions are numbered anew by date.  All other rows stay as they are.
    """
    frames = {"code_book": t.code_book}
    for name in ("person_names", *PERSON_TABLES):
        rest = t[name].join(persons.select("pidm"), "pidm", "left_anti")
        frames[name] = rest.select(t[name].columns).unionByName(_moved(t[name].join(persons, "pidm"), name))
    return SourceTables(t.spark, None, frames)


def merged_person_records_of(t: SourceTables) -> DataFrame:
    persons = same_persons(t)
    merged = merged_tables(t, persons)
    names = current_names(merged).select("pidm", "last_name", "first_name", "mi")
    bio = bio_record(merged).select("pidm", F.col("bio_birth_date").alias("birth_date"), F.col("bio_sex").alias("sex"))
    sources = persons.groupBy(F.col("kept_pidm").alias("pidm")).agg(F.array_sort(F.collect_list("pidm")).alias("merged_pidms"))
    out = names.join(bio, "pidm", "left").join(merged.study_cohort.select("pidm", "study_id"), "pidm", "left").join(sources, "pidm", "left")
    counted = [n for n in ("person_names", *PERSON_TABLES) if n not in ("person_bio", "study_cohort")]
    listed = lambda tables: reduce(DataFrame.unionByName, [tables[n].select("pidm", F.lit(n).alias("table")) for n in counted])
    rest = listed(t).join(persons.select("pidm"), "pidm", "left_anti")
    rows = rest.unionByName(listed({n: _moved(t[n].join(persons, "pidm"), n) for n in counted}))
    held = rows.groupBy("pidm").agg(*[F.count_if(F.col("table") == n).alias(f"{n}_rows") for n in counted])
    return out.join(held, "pidm").select(
        "pidm", F.coalesce("merged_pidms", F.array("pidm")).alias("merged_pidms"), "study_id", "last_name", "first_name", "mi",
        "birth_date", "sex", *[f"{n}_rows" for n in counted])


def merged_person_records(spark: SparkSession, location: str) -> DataFrame:
    """One row per named person after merging records entered twice, with the pidms merged and the rows held in each table.

    ``student_extract_of`` over :func:`merged_tables` gives the submission with one row per person.
    """
    return merged_person_records_of(SourceTables(spark, location))
