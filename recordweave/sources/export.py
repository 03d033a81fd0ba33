"""The submission file: the extract written as comma-separated text in its fixed layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.types import _parse_datatype_string

from recordweave.plans.layout import LAYOUT
from recordweave.session import run_folder

# Writer options: header line, blank (not quoted) empty and NULL fields, double-quote escaping and
# no trimming, so text is delivered exactly as it is in the extract.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def layout_schema(layout: list[tuple[str, str]] = LAYOUT) -> StructType:
    return StructType([StructField(n, _parse_datatype_string(t), True) for n, t in layout])


def write_extract(df: DataFrame, path: str, layout: list[tuple[str, str]] = LAYOUT) -> str:
    """Write ``df`` in ``layout`` order as CSV under the new folder ``path``; returns ``path``.

    The write is parallel, one part file per partition.
    """
    df.select(*[F.col(n).cast(t) for n, t in layout]).write.options(**CSV_OPTIONS).csv(path)
    return path


def read_extract(spark: SparkSession, path: str, layout: list[tuple[str, str]] = LAYOUT) -> DataFrame:
    """Read a written extract back with the layout's declared types (never inferred)."""
    return (spark.read.schema(layout_schema(layout)).options(**CSV_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))


def student_extract_csv(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Write the student extract as the submission CSV and return the file's rows as read back."""
    from recordweave.plans.extract import student_extract
    target = path or run_folder(spark, "extract-csv")
    write_extract(student_extract(spark, location), target)
    return read_extract(spark, target)
