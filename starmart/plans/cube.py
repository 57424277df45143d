"""Sales totals at every level of detail, for reporting tools."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.measures import MONEY, money
from starmart.plans.star import Star
from starmart.session import checkpoint_dir

c = F.col

DIMENSIONS = ["year", "country_code", "store_type", "category"]


def _levels(value) -> Column:
    """For each subset of the dimensions its name and the values of ``value``, null outside it."""
    levels = []
    for inside in product((True, False), repeat=len(DIMENSIONS)):
        values = [(value(name) if held else F.lit(None).cast("string")).alias(name) for name, held in zip(DIMENSIONS, inside)]
        level = ",".join(name for name, held in zip(DIMENSIONS, inside) if held)
        levels.append(F.struct(F.lit(level).alias("level"), *values))
    return F.array(*levels)


def sales_cube(star: Star) -> DataFrame:
    """Orders, units, revenue and customers for every subset of year, country, store type and category.

    ``level`` names the dimensions of a row, which tells a subtotal from a null value.  The
    fact is reduced once to the finest level per customer.  Sums then roll up from the few
    finest combinations.  A customer's combinations, as few, are gathered in one row that
    lists the cells the customer belongs to, so distinct customers are counted exactly
    without repeating the fact for each level.
    """
    checkpoint_dir(star.orders.sparkSession)
    quantity = F.coalesce("product_quantity", F.lit(0).cast("smallint"))
    lines = (
        star.orders.join(star.products.select("product_code", "product_price", "category"), "product_code")
        .join(star.stores.select("store_code", "country_code", "store_type"), "store_code")
        .join(star.sale_times.select("date_uuid", "year"), "date_uuid")
    )
    finest = lines.groupBy("user_uuid", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(quantity).alias("units"), F.sum(c("product_price") * quantity).alias("sales")
    ).checkpoint()

    sums = [F.sum(name).alias(name) for name in ("orders", "units", "sales")]
    cells = finest.groupBy(*DIMENSIONS).agg(*sums).select(F.inline(_levels(c)), "orders", "units", "sales")
    held = finest.where("user_uuid is not null").groupBy("user_uuid").agg(F.collect_list(F.struct(*DIMENSIONS)).alias("held"))
    customers = held.select(F.inline(F.array_distinct(F.flatten(F.transform("held", lambda combination: _levels(lambda name: combination[name]))))))
    # Grouping treats nulls as values, so both kinds of rows meet without a join.
    both = cells.withColumn("customers", F.lit(0)).unionByName(customers.withColumn("customers", F.lit(1)), allowMissingColumns=True)
    return both.groupBy("level", *DIMENSIONS).agg(*sums, F.sum("customers").alias("customers")).select(
        "level", *DIMENSIONS, "orders", "units", money(F.coalesce("sales", F.lit(0))).cast(MONEY).alias("total_sales"), "customers"
    )
