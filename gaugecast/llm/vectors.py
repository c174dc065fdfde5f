"""Vectors as search operators take them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` with vectors of doubles, one row per id.

    Rows without an id, without a vector, or with a null or non-finite
    component are left out.  If an id is on several rows, its smallest vector
    (in array order) stands for it.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))
