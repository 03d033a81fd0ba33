"""Account jobs: which payments and aid settled which charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.sources.tables import SourceTables

# An account with more transactions is matched in several stretches of its money.
STRETCH_ROWS = 20_000

KEYS = ["pidm", "credit", "day"]


def payment_allocation_of(t: SourceTables) -> DataFrame:
    """Charges and credits of an account each lie end to end on a line of money; where they overlap, one pays the other.

    No task sees a whole large account: places on the line come from the sums of
    days, and the overlaps are found in stretches of the line.
    """
    cents = (F.abs("amount") * 100).cast("long")
    moved = (t.account_charges.select("pidm", "tran_number", "detail_code", "amount", "effective_date").dropDuplicates(["pidm", "tran_number"])
             .filter(F.col("amount") != 0)
             .select("pidm", "tran_number", "detail_code", "effective_date", (F.col("amount") < 0).alias("credit"),
                     F.to_date("effective_date").alias("day"), cents.alias("cents")))
    days = moved.groupBy(KEYS).agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("rows"))
    account = Window.partitionBy("pidm")
    earlier = Window.partitionBy("pidm", "credit").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    line = F.greatest(*[F.coalesce(F.sum(F.when(F.col("credit") == side, F.col("cents"))).over(account), F.lit(0)) for side in (True, False)])
    stretches = F.ceil(F.sum("rows").over(account) / STRETCH_ROWS)
    days = days.select(*KEYS, F.coalesce(F.sum("cents").over(earlier), F.lit(0)).alias("before"), F.ceil(line / stretches).alias("stretch"))
    so_far = Window.partitionBy(*KEYS).orderBy("effective_date", "tran_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    entry = F.struct(F.col("tran_number").alias("tran"), F.col("detail_code").alias("code"))
    placed = (moved.withColumn("within", F.sum("cents").over(so_far)).join(days, KEYS)
              .select("pidm", "stretch", (F.col("before") + F.col("within")).alias("end"), "cents",
                      F.when(~F.col("credit"), entry).alias("charge"), F.when(F.col("credit"), entry).alias("payment")))
    places = F.sequence(F.floor((F.col("end") - F.col("cents")) / F.col("stretch")), F.floor((F.col("end") - 1) / F.col("stretch")))
    placed = (placed.withColumn("place", F.explode(places))
              .withColumn("end", F.least("end", (F.col("place") + 1) * F.col("stretch"))))
    # Between two neighbouring ends the money belongs to the next charge and the next payment to end.  From the last end
    # backwards these are the ones met last.
    order = Window.partitionBy("pidm", "place").orderBy(F.col("end").desc())
    met = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = placed.select("pidm", (F.col("end") - F.coalesce(F.lead("end").over(order), F.col("place") * F.col("stretch"))).alias("cents"),
                           *[F.last(side, ignorenulls=True).over(met).alias(side) for side in ("charge", "payment")])
    return (shared.filter(F.col("cents") > 0).groupBy("pidm", "charge", "payment").agg(F.sum("cents").alias("cents"))
            .select("pidm", F.col("charge.tran").alias("charge_tran"), F.col("payment.tran").alias("credit_tran"),
                    F.col("charge.code").alias("charge_code"), F.col("payment.code").alias("credit_code"),
                    (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("amount")))


def payment_allocation(spark: SparkSession, location: str) -> DataFrame:
    """The money that each credit paid towards each charge, oldest first.

    The unpaid rest of a charge has no ``credit_tran``, the unused rest of a
    credit no ``charge_tran``.  Re-sent transactions count once.
    """
    return payment_allocation_of(SourceTables(spark, location))


# SQL (DuckDB dialect) stating what the job returns.
PAYMENT_ALLOCATION_SQL = """WITH t AS (SELECT DISTINCT pidm, tran_number, detail_code, amount, effective_date FROM account_charges WHERE amount <> 0),
s AS (SELECT *, CAST(sum(abs(amount)) OVER (PARTITION BY pidm, amount > 0 ORDER BY effective_date, tran_number) AS DECIMAL(22,2)) AS upto FROM t),
c AS (SELECT *, upto - amount AS since FROM s WHERE amount > 0),
p AS (SELECT *, upto + amount AS since FROM s WHERE amount < 0),
shared AS (SELECT c.pidm, c.tran_number AS charge_tran, p.tran_number AS credit_tran, c.detail_code AS charge_code, p.detail_code AS credit_code,
    least(c.upto, p.upto) - greatest(c.since, p.since) AS amount
  FROM c JOIN p ON p.pidm = c.pidm AND p.since < c.upto AND c.since < p.upto),
totals AS (SELECT pidm, coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS charged, coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS paid FROM t GROUP BY pidm)
SELECT pidm, charge_tran, credit_tran, charge_code, credit_code, CAST(amount AS DECIMAL(12,2)) AS amount FROM shared
UNION ALL SELECT c.pidm, c.tran_number, NULL, c.detail_code, NULL, CAST(c.upto - greatest(c.since, paid) AS DECIMAL(12,2))
  FROM c JOIN totals USING (pidm) WHERE c.upto > paid
UNION ALL SELECT p.pidm, NULL, p.tran_number, NULL, p.detail_code, CAST(p.upto - greatest(p.since, charged) AS DECIMAL(12,2))
  FROM p JOIN totals USING (pidm) WHERE p.upto > charged"""
