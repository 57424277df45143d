"""Mergeable quantile sketches: counts of values in buckets that widen with the value.

A sketch is a set of rows (keys, bucket, weight).  Two sketches merge by adding
weights, in any order and with the same result, so sketches per source roll up
into sketches per language.  A quantile is off by at most half a bucket's width,
by default 1% of its value, plus 0.001.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Relative width of a bucket.
WIDTH = 0.02
_UNIT = 0.001


def bucket(value: Column, width: float = WIDTH) -> Column:
    """The bucket of a value; negative values count as 0, null stays null."""
    return F.round(F.log1p(F.greatest(value, F.lit(0.0)) / _UNIT) / math.log1p(width)).cast("int")


def bucket_value(number: Column, width: float = WIDTH) -> Column:
    """The value in the middle of a bucket."""
    return F.expm1(number * math.log1p(width)) * _UNIT


def merged(sketches: DataFrame, *keys: str) -> DataFrame:
    """One sketch for each value of ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def quantiles(sketches: DataFrame, keys: list[str], width: float = WIDTH, **shares: float) -> DataFrame:
    """For each value of ``keys`` the total weight and one column per named share, such as ``median=0.5``.

    ``width`` is that of the buckets.  Whatever a sketch counts, it has at most some 100 / width rows.
    """
    upto = Window.partitionBy(*keys).orderBy("bucket")
    every = Window.partitionBy(*keys)
    placed = sketches.withColumn("upto", F.sum("weight").over(upto)).withColumn("total", F.sum("weight").over(every))
    least = [bucket_value(F.min(F.when(F.col("upto") >= share * F.col("total"), F.col("bucket"))), width).alias(name) for name, share in shares.items()]
    return placed.groupBy(*keys).agg(F.max("total").alias("total"), *least)
