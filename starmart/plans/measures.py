"""Revenue measures over the fact, shared by the sales reports.

Revenue is ``product_price * product_quantity`` in exact decimals, so totals do
not depend on partitioning or summation order; it is rounded half-up to pennies
only after summing.

Dimensions that grow with the fact (sale times, users, cards) are joined after
the fact is pre-aggregated on the join key: the aggregation combines rows on
each partition before its shuffle, a hot key collapses map-side, and the join
reuses the aggregate's partitioning.  The fixed-size product and store
dimensions are left to Spark's size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col

MONEY = "decimal(38,2)"


def line_sales() -> Column:
    """Exact revenue of one order row: ``decimal(12,2) * smallint``."""
    return c("product_price") * c("product_quantity")


def money(col: Column) -> Column:
    """Round half-up to 2 places as ``decimal(38,2)``."""
    return F.round(col, 2).cast(MONEY)


def exact_double_sum(col: Column) -> Column:
    """Sum of a double column accumulated in decimals (12 places), as a double.

    A plain double sum depends on the order rows are added in, so it could
    change with partitioning; this one does not.
    """
    return F.sum(col.cast("decimal(38,12)")).cast("double")


def exact_mean(col: Column) -> Column:
    """Mean of a numeric column as a double: exact sum over the non-null count."""
    return F.sum(col).cast("double") / F.count(col)


def priced_lines(orders: DataFrame, products: DataFrame, *product_columns: str) -> DataFrame:
    """Fact rows inner-joined to their product, with ``line_sales``."""
    prod = products.select("product_code", "product_price", *product_columns)
    return orders.join(prod, "product_code").withColumn("line_sales", line_sales())


def base_measures() -> list[Column]:
    """Row count, units and raw (unrounded) revenue of a group of priced lines."""
    return [
        F.count(F.lit(1)).alias("orders"),
        F.sum("product_quantity").alias("units"),
        F.sum("line_sales").alias("sales"),
    ]


def rolled_measures() -> list[Column]:
    """Combine groups produced by :func:`base_measures`."""
    return [
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("sales").alias("sales"),
    ]


def measures_by_dimension(
    lines: DataFrame,
    key: str,
    dim: DataFrame,
    attributes: list[str],
    extra: list[Column] | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Measures of priced lines grouped by attributes of a large dimension.

    Lines are first aggregated per join key (and any ``carry`` columns of the
    lines; null keys cannot match and are left out), then joined to the
    dimension, then regrouped by the attributes.  A fact row matching several
    dimension rows counts once per match, as a row-level join would.
    """
    carry = carry or []
    per_key = lines.filter(c(key).isNotNull()).groupBy(key, *carry).agg(*base_measures())
    dim_cols = [a for a in attributes if a != key and a not in carry]
    joined = per_key.join(dim.select(key, *dim_cols), key)
    return joined.groupBy(*attributes).agg(*rolled_measures(), *(extra or []))


def finish(df: DataFrame, keys: list[str], with_counts: bool = True) -> DataFrame:
    """Project keys and the published measures (orders, units, total_sales)."""
    cols = [c(k) for k in keys]
    if with_counts:
        cols += [c("orders").cast("bigint").alias("orders"), c("units").cast("bigint").alias("units")]
    return df.select(*cols, money(c("sales")).alias("total_sales"))


def as_number(col: Column) -> Column:
    """Integer value of a plain digit text, for ordering months and years numerically."""
    return col.try_cast("int")


def sale_date() -> Column:
    """The calendar day of a row of sale times."""
    return F.make_date(c("year").try_cast("int"), c("month").try_cast("int"), c("day").try_cast("int"))
