"""Alerts for charges that stay unpaid, raised as transactions arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from recordweave.operators.totals import running_total
from recordweave.session import job_folder
from recordweave.streaming.jobs import source_stream, source_version
from recordweave.streaming.keyed_table import BATCH_COLUMN, KeyedTable

TIME_TO_PAY = dt.timedelta(days=30)
ALERT = "pidm long, tran_number long, due_at timestamp_ntz, unpaid decimal(12,2)"


def unpaid_charges(transactions: DataFrame, now: dt.datetime) -> DataFrame:
    """Charges due by ``now`` that the credits entered by their due time did not pay, oldest charges paid first."""
    rows = (transactions.dropDuplicates(["pidm", "tran_number"])
            .select("pidm", "tran_number", "entry_date", (F.col("amount") * 100).cast("long").alias("cents")))
    charges = running_total(rows.filter("cents > 0"), "pidm", "entry_date", ["tran_number"], "cents", "charged")
    none = F.lit(0).cast("long")
    # Credits of the very moment at which a charge is due still count.
    events = (charges.select("pidm", "tran_number", (F.col("entry_date") + F.lit(TIME_TO_PAY)).alias("at"), F.lit(1).alias("due"), "cents", "charged", none.alias("credit"))
              .unionByName(rows.filter("cents < 0").select("pidm", "tran_number", F.col("entry_date").alias("at"), F.lit(0).alias("due"),
                                                           none.alias("cents"), none.alias("charged"), (-F.col("cents")).alias("credit"))))
    unpaid = F.least("cents", F.col("charged") - F.col("credited"))
    return (running_total(events, "pidm", "at", ["due"], "credit", "credited")
            .filter((F.col("due") == 1) & (F.col("at") <= F.lit(now)) & (unpaid > 0))
            .select("pidm", "tran_number", F.col("at").alias("due_at"), (unpaid.cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("unpaid")))


def unpaid_charge_alerts(spark: SparkSession, location: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """An alert for each charge still unpaid 30 days after its entry, kept current as transactions arrive.

    The clock is the latest entry date met.  Each batch looks again at the
    accounts that it holds and at those with a charge that has come due since,
    so an alert needs no further row of its account.  Rows may arrive in any
    order: one that arrives late can change or take back an alert.  Progress is
    kept in ``folder``, by default one for each source location; a restarted job
    resumes there, and a repeated batch changes nothing.
    """
    folder = folder or job_folder(spark, "unpaid_charge_alerts", source_version(spark, location, ["account_charges"]))
    alerts = KeyedTable(f"{folder}/table", ["pidm", "tran_number"], _parse_datatype_string(ALERT))

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{folder}/transactions/{BATCH_COLUMN}={batch_id}")
        met = batch.sparkSession.read.parquet(f"{folder}/transactions").filter(F.col(BATCH_COLUMN) <= batch_id)
        new, due = F.col(BATCH_COLUMN) == batch_id, F.col("entry_date") + F.lit(TIME_TO_PAY)
        clock = met.agg(F.max("entry_date").alias("now"), F.max(F.when(~new, F.col("entry_date"))).alias("before")).first()
        if clock.now is None:
            return
        came_due = (due <= F.lit(clock.now)) & (due > F.lit(clock.before)) if clock.before else F.lit(False)
        accounts = met.filter(new | came_due).select("pidm").distinct()
        # Dealt anew by both keys, the rows of a very large account do not stay together.
        theirs = met.join(accounts, "pidm", "left_semi").repartition("pidm", "tran_number")
        unpaid = unpaid_charges(theirs, clock.now)
        taken_back = (alerts.read(batch.sparkSession).join(accounts, "pidm", "left_semi").join(unpaid, alerts.keys, "left_anti")
                      .withColumn("unpaid", F.lit(0).cast("decimal(12,2)")))
        alerts.upsert(unpaid.unionByName(taken_back), batch_id)

    stream = source_stream(spark, location, "account_charges", files_per_batch).select("pidm", "tran_number", "amount", "entry_date")
    query = (stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(update).trigger(availableNow=True).start())
    query.awaitTermination()
    return alerts.read(spark).filter("unpaid > 0")


# SQL (DuckDB dialect) stating the alerts once every row has arrived.
UNPAID_CHARGE_ALERTS_SQL = """WITH t AS (SELECT DISTINCT pidm, tran_number, amount, entry_date FROM account_charges),
c AS (SELECT *, entry_date + INTERVAL 30 DAY AS due_at, sum(amount) OVER (PARTITION BY pidm ORDER BY entry_date, tran_number) AS charged FROM t WHERE amount > 0),
p AS (SELECT pidm, entry_date, sum(-sum(amount)) OVER (PARTITION BY pidm ORDER BY entry_date) AS credited FROM t WHERE amount < 0 GROUP BY pidm, entry_date),
u AS (SELECT c.pidm, c.tran_number, c.due_at, least(c.amount, c.charged - coalesce(p.credited, 0)) AS unpaid
  FROM c ASOF LEFT JOIN p ON p.pidm = c.pidm AND p.entry_date <= c.due_at)
SELECT pidm, tran_number, due_at, CAST(unpaid AS DECIMAL(12,2)) AS unpaid FROM u
WHERE unpaid > 0 AND due_at <= (SELECT max(entry_date) FROM account_charges)"""
