"""A keyed table that streaming jobs upsert into, one micro-batch at a time.

Each micro-batch writes the rows whose key changed in that batch to its own
folder, ``<path>/changes/batch=<id>``.  A replayed batch (after a restart
before the batch was committed) has the same id and adds the same rows again,
which changes no key's latest row, so nothing ever has to be removed.  Reading the table
takes, for every key, the row of the latest batch that touched it: newer
values replace older ones (update) and new keys appear (insert).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordweave.operators.history import latest

BATCH_COLUMN = "batch"


class KeyedTable:
    def __init__(self, path: str, keys: list[str], schema: StructType):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    @property
    def changes(self) -> str:
        return f"{self.path}/changes"

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Write the changed rows of one micro-batch (idempotent per ``batch_id``)."""
        batch.select(*self.schema.fieldNames()).write.mode("append").parquet(
            f"{self.changes}/{BATCH_COLUMN}={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: the latest written row of every key (empty before the first batch)."""
        try:
            rows = spark.read.parquet(self.changes)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            # No batch has been written yet.
            return spark.createDataFrame([], self.schema)
        current = latest(rows, self.keys, [F.col(BATCH_COLUMN).desc()])
        return current.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
