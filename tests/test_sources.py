"""CSV and Parquet sources: header binding, exact text, file order."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T
from riskloom.sources.tables import with_file_order


def write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_parquet_file_order_across_files(spark):
    folder = tempfile.mkdtemp(prefix="pq-order-")
    spark.createDataFrame([(3,), (4,)], "v int").coalesce(1).write.parquet(os.path.join(folder, "b"))
    spark.createDataFrame([(1,), (2,)], "v int").coalesce(1).write.parquet(os.path.join(folder, "a"))
    df = with_file_order(spark.read.parquet(os.path.join(folder, "*")))
    assert [r.v for r in df.orderBy("_row_order").collect()] == [1, 2, 3, 4]
