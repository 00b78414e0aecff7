"""Parquet tables of the credit domain, with an explicit file order.

"First row" in the applicant and repayment files means file order: files by
path, then row position.  Spark has no row order of its own, so
``with_file_order`` captures it at the scan as one bigint, built from the
Parquet row index and the rank of the file path.  The value is the same however
the data is later partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORDER_COL = "_row_order"

# Bits left for the row position inside one file (about 10^12 rows per file).
_ROW_BITS = 40


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, file_order: bool = False) -> DataFrame:
    """Read one table; with ``file_order`` add ``_row_order`` (bigint, file order)."""
    df = spark.read.parquet(table_path(root, name))
    return with_file_order(df) if file_order else df


def with_file_order(df: DataFrame, col: str = ORDER_COL) -> DataFrame:
    """Add ``col``: a bigint that sorts rows by (file path, row position).

    ``df`` must be a Parquet scan.  A single file needs only the row index.
    With several files the distinct paths (one row per file, a size known
    from the listing) are ranked and broadcast back to the rows.
    """
    position = F.col("_metadata.row_index")
    if len(df.inputFiles()) <= 1:
        return df.withColumn(col, position)
    files = (
        df.select(F.col("_metadata.file_path").alias("_file"))
        .distinct()
        .withColumn("_file_no", F.row_number().over(Window.orderBy("_file")) - 1)
    )
    return (
        df.withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_pos", position)
        .join(F.broadcast(files), "_file")
        .withColumn(col, F.shiftleft(F.col("_file_no").cast("long"), _ROW_BITS) + F.col("_pos"))
        .drop("_file", "_file_no", "_pos")
    )
