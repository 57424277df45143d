"""Reading raw source tables stored as Parquet, checked against declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column."""


def conform_to_schema(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    A missing column is an error rather than a silent column of nulls.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{table} lacks declared columns {missing}")
    cols = []
    for field in schema.fields:
        current = df.schema[field.name].dataType
        col = F.col(f"`{field.name}`")
        cols.append(col if current == field.dataType else col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw source table from ``{folder}/{table}.parquet`` with its declared schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return conform_to_schema(df, RAW_SCHEMAS[table], table)
