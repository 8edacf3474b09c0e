"""CSV staging and reading.

Staging writes a table as CSV with a header, quoting fields that hold the
separator, quotes or line breaks, doubling inner quotes, and keeping leading
and trailing white space (Spark's writer trims by default).  Each run writes to
a fresh folder that the job creates itself, so concurrent readers of an older
copy are never disturbed and nothing outside the job's own output is removed.

Readers: typed with a declared schema, typed by inference (an extra pass over
the data, as a file of unknown types needs), and many-line records for free
text.  Many-line CSV files cannot be split, so large text inputs should be
staged as many files; the writer produces one file per partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sieve.session import written

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    # Files with many-line records can't be split, so none may hold a large share of a table.
    "maxRecordsPerFile": "1000000",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def new_run_folder(landing_root: str) -> str:
    """A fresh, not-yet-existing folder for one staging run below ``landing_root``."""
    return f"{landing_root.rstrip('/')}/run-{uuid.uuid4().hex[:16]}"


def write_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as CSV with a header into ``folder``, which must not exist yet."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(folder)
    return folder


def stage_csv(df: DataFrame, landing_root: str) -> str:
    """Stage a fresh CSV copy of ``df`` below ``landing_root``; returns its folder."""
    return write_csv(df, new_run_folder(landing_root))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read CSV with a declared schema; cells that do not parse become null."""
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("multiLine", "true" if multi_line else "false")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read CSV with header and types inferred from the values (strings keep their spaces)."""
    return (
        spark.read.options(**READ_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .option("multiLine", "true")
        .csv(path)
    )


def with_positions(rows: DataFrame) -> DataFrame:
    """``rows`` just read from many-line CSV, stored once, with a column ``position``.

    The position is the file's place in the order of names and the row's number in the file.
    One task reads a file of many-line records from its first row to its last, so numbers
    given while reading follow one another and need only be counted from the file's first one.
    """
    read = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_row"))
    kept = written(read, "csv-rows")
    starts = kept.groupBy("_file").agg(F.min("_row").alias("_start"))
    # One row a file: ordering them in a single task is cheap.
    starts = starts.withColumn("_place", F.row_number().over(Window.orderBy("_file")))
    position = F.concat_ws(":", F.col("_place"), F.col("_row") - F.col("_start"))
    return kept.join(starts, "_file").withColumn("position", position).drop("_file", "_row", "_start", "_place")
