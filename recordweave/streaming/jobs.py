"""Streaming jobs over appended source rows.

Each job is a stateful streaming aggregate keyed like its target table.  The
state store keeps one winning row (or flag set, or total) per key, so the
result does not depend on arrival order or batch split; in update mode every
micro-batch emits only the keys it changed, and ``foreachBatch`` upserts them
into a :class:`KeyedTable`.  Progress lives in a checkpoint folder: a
restarted query resumes after the last committed batch and replays an
uncommitted one into the same batch folder, so no row is lost or counted twice.
Each job keeps its folder for a source location, so calling it again resumes.
A table stored as one file cannot grow, only be replaced: the job then starts
anew and reads the new file whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordweave.config import DEFAULT_CONFIG
from recordweave.functions.codes import epoch_micros
from recordweave.session import job_folder
from recordweave.sources.schemas import SCHEMAS
from recordweave.streaming.keyed_table import KeyedTable


def source_stream(spark: SparkSession, location: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows appended to ``<location>/<table>.parquet`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_as_glob(f"{location.rstrip('/')}/{table}.parquet"))


def _as_glob(path: str) -> str:
    """The same path written as a glob (first letter of the last part in brackets).

    The file stream source takes a folder or a glob; a table stored as one
    Parquet file is neither, while the glob matches exactly that file, or every
    file under it when the table is a folder of part files.
    """
    head, _, last = path.rpartition("/")
    return f"{head}/[{last[0]}]{last[1:]}"


def _micros(c: str) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, for ordering inside structs."""
    return epoch_micros(c)


def current_names_aggregate(names: DataFrame) -> DataFrame:
    """Current name per pidm; if a pidm had several current rows, the newest, then smallest, wins."""
    cur = names.filter(F.col("change_ind").isNull())
    row = F.struct("id", "last_name", "first_name", "mi", "entity_ind", "activity_date")
    order = F.struct((-_micros("activity_date")).alias("a"), "last_name", "first_name", "mi", "id", "entity_ind")
    return cur.groupBy("pidm").agg(F.min_by(row, order).alias("r")).select("pidm", "r.*")


def preferred_email_aggregate(emails: DataFrame) -> DataFrame:
    cfg = DEFAULT_CONFIG
    cand = emails.filter((F.col("status_ind") == cfg.active_email_status)
                         & (F.col("preferred_ind") == cfg.preferred_flag))
    low = F.lower(F.col("email_address"))
    row = F.struct(low.alias("preferred_email"), F.col("activity_date"))
    order = F.struct((-_micros("activity_date")).alias("a"), low.alias("e"))
    return cand.groupBy("pidm").agg(F.min_by(row, order).alias("r")).select("pidm", "r.*")


BIO_COLUMNS = ["ssn", "birth_date", "sex", "mrtl_code", "citz_code", "ethn_cde", "name_suffix",
               "citz_ind", "activity_date"]


def bio_aggregate(bio: DataFrame) -> DataFrame:
    """One demographics row per pidm: the greatest activity date wins; copies change nothing."""
    row = F.struct(*BIO_COLUMNS)
    order = F.struct((-_micros("activity_date")).alias("a"), *BIO_COLUMNS[:-1])
    return bio.groupBy("pidm").agg(F.min_by(row, order).alias("r")).select("pidm", "r.*")


def veteran_evidence_stream(charges: DataFrame, terms: DataFrame) -> DataFrame:
    """Veteran flags per pidm from both streams; a flag once set stays set."""
    cfg = DEFAULT_CONFIG
    c = (charges.filter((F.col("detail_code") == cfg.veteran_detail_code) & (F.col("amount") > 0))
         .select("pidm", F.lit(True).alias("b"), F.lit(False).alias("v"), F.lit(False).alias("f")))
    t = (terms.select("pidm", F.lit(False).alias("b"),
                      F.coalesce(F.col("vetc_code").isin(list(cfg.veteran_cert_codes)), F.lit(False)).alias("v"),
                      F.coalesce(F.array_contains("atts_codes", cfg.veteran_attribute), F.lit(False)).alias("f"))
         .filter(F.col("v") | F.col("f")))
    return c.unionByName(t).groupBy("pidm").agg(
        F.bool_or("b").alias("has_benefit_charge"), F.bool_or("v").alias("has_vet_code"),
        F.bool_or("f").alias("has_vfor"))


def daily_charge_totals(charges: DataFrame) -> DataFrame:
    """Distinct transactions and their exact amount per effective day and detail code.

    Re-sent copies are dropped by (pidm, tran_number) across all batches; a
    late row still counts in its effective day, so no watermark bounds the state.
    """
    tx = charges.select("pidm", "tran_number", "effective_date", "detail_code", "amount") \
        .dropDuplicates(["pidm", "tran_number"])
    return tx.groupBy(F.to_date("effective_date").alias("effective_day"), "detail_code").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(22,2)").alias("amount"))


def run_upsert_stream(spark: SparkSession, updates: DataFrame, keys: list[str], folder: str,
                      available_now: bool = True) -> tuple[KeyedTable, StreamingQuery]:
    """Start ``updates`` (an update-mode streaming aggregate) upserting into ``<folder>/table``."""
    table = KeyedTable(f"{folder}/table", keys, updates.schema)
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", f"{folder}/checkpoint")
              .foreachBatch(table.upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return table, writer.start()


def _run_to_end(spark: SparkSession, updates: DataFrame, keys: list[str], folder: str) -> DataFrame:
    table, query = run_upsert_stream(spark, updates, keys, folder)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table.read(spark)


def source_version(spark: SparkSession, location: str, tables: list[str]) -> str:
    """``location`` with the modification time and length of each of ``tables`` that is stored as one file."""
    version = [location.rstrip("/")]
    for table in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version[0]}/{table}.parquet")
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        if status.isFile():
            version.append(f"{table}:{status.getModificationTime()}:{status.getLen()}")
    return "\n".join(version)


def _stream_job(build: Callable[..., DataFrame], tables: list[str], keys: list[str], name: str):
    def job(spark: SparkSession, location: str, folder: str | None = None,
            files_per_batch: int | None = None) -> DataFrame:
        sources = [source_stream(spark, location, t, files_per_batch) for t in tables]
        return _run_to_end(spark, build(*sources), keys, folder or job_folder(spark, name, source_version(spark, location, tables)))
    job.__name__ = name
    return job


current_name_stream = _stream_job(current_names_aggregate, ["person_names"], ["pidm"], "current_name_stream")
current_name_stream.__doc__ = "Keep a table of each person's current name as name rows arrive."

preferred_email_stream = _stream_job(preferred_email_aggregate, ["emails"], ["pidm"], "preferred_email_stream")
preferred_email_stream.__doc__ = "Keep each person's current preferred e-mail address as e-mail rows arrive."

bio_upsert_stream = _stream_job(bio_aggregate, ["person_bio"], ["pidm"], "bio_upsert_stream")
bio_upsert_stream.__doc__ = "Merge arriving demographics rows into a table with one row per person."

veteran_flag_stream = _stream_job(veteran_evidence_stream, ["account_charges", "student_terms"], ["pidm"],
                                  "veteran_flag_stream")
veteran_flag_stream.__doc__ = "Flag persons as veterans as soon as any evidence arrives in either stream."

daily_charge_totals_stream = _stream_job(daily_charge_totals, ["account_charges"], ["effective_day", "detail_code"],
                                         "daily_charge_totals_stream")
daily_charge_totals_stream.__doc__ = "Total distinct transactions per effective day and detail code as they arrive."


# ---------------------------------------------------------------------------
# SQL (DuckDB dialect) stating each stream's final table once every row has arrived.
# ---------------------------------------------------------------------------

CURRENT_NAME_STREAM_SQL = """SELECT pidm, id, last_name, first_name, mi, entity_ind, activity_date FROM (
  SELECT *, row_number() OVER (PARTITION BY pidm ORDER BY activity_date DESC, last_name ASC NULLS FIRST,
    first_name ASC NULLS FIRST, mi ASC NULLS FIRST, id ASC NULLS FIRST, entity_ind ASC NULLS FIRST) AS rn
  FROM person_names WHERE change_ind IS NULL) WHERE rn = 1"""

PREFERRED_EMAIL_STREAM_SQL = """SELECT pidm, preferred_email, activity_date FROM (
  SELECT pidm, lower(email_address) AS preferred_email, activity_date,
    row_number() OVER (PARTITION BY pidm ORDER BY activity_date DESC, lower(email_address) ASC) AS rn
  FROM emails WHERE status_ind = 'A' AND preferred_ind = 'Y') WHERE rn = 1"""

BIO_UPSERT_STREAM_SQL = """SELECT DISTINCT pidm, ssn, birth_date, sex, mrtl_code, citz_code, ethn_cde, name_suffix,
  citz_ind, activity_date FROM person_bio"""

VETERAN_FLAG_STREAM_SQL = """SELECT pidm, bool_or(k = 1) AS has_benefit_charge, bool_or(k = 2) AS has_vet_code,
  bool_or(k = 3) AS has_vfor
FROM (SELECT pidm, 1 AS k FROM account_charges WHERE detail_code = 'EX21' AND amount > 0
      UNION ALL SELECT pidm, 2 FROM student_terms WHERE vetc_code IN ('0', '1', '2', '4', '6', '7', '9', 'P')
      UNION ALL SELECT pidm, 3 FROM student_terms WHERE list_contains(atts_codes, 'VFOR'))
GROUP BY pidm"""

DAILY_CHARGE_TOTALS_STREAM_SQL = """SELECT CAST(effective_date AS DATE) AS effective_day, detail_code,
  count(*) AS transactions, CAST(sum(amount) AS DECIMAL(22, 2)) AS amount
FROM (SELECT DISTINCT pidm, tran_number, effective_date, detail_code, amount FROM account_charges)
GROUP BY ALL"""
