"""The star schema: one fact and five dimensions, built lazily from raw sources
or read back from a published warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.rows import Cleaned
from starmart.plans import cleaning
from starmart.sources.raw import read_raw
from starmart.sources.versions import Version, current_version, read_table

# Published table name -> (raw source table, cleaner).
CLEANERS = {
    "dim_users": ("legacy_users", cleaning.clean_users),
    "dim_card_details": ("card_details", cleaning.clean_cards),
    "dim_store_details": ("store_details", cleaning.clean_stores),
    "dim_products": ("products", cleaning.clean_products),
    "orders_table": ("orders_table", cleaning.conform_orders),
    "dim_date_times": ("date_details", cleaning.clean_sale_times),
}


class Star:
    """Access to the six star tables by attribute."""

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    @property
    def users(self) -> DataFrame:
        return self.table("dim_users")

    @property
    def cards(self) -> DataFrame:
        return self.table("dim_card_details")

    @property
    def stores(self) -> DataFrame:
        return self.table("dim_store_details")

    @property
    def products(self) -> DataFrame:
        return self.table("dim_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("orders_table")

    @property
    def sale_times(self) -> DataFrame:
        return self.table("dim_date_times")


class RawStar(Star):
    """The star as the cleaners produce it from the raw source tables in ``folder``.

    Nothing is read until a table is used, and each table is only a lazy plan:
    queries that need two dimensions never touch the other sources.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cleaned: dict[str, Cleaned] = {}

    def raw(self, source: str) -> DataFrame:
        return read_raw(self.spark, self.folder, source)

    def cleaned(self, name: str) -> Cleaned:
        if name not in self._cleaned:
            source, cleaner = CLEANERS[name]
            self._cleaned[name] = cleaner(self.raw(source))
        return self._cleaned[name]

    def table(self, name: str) -> DataFrame:
        return self.cleaned(name).kept


class PublishedStar(Star):
    """The star tables published under a warehouse folder, all of one version."""

    def __init__(self, spark: SparkSession, root: str, version: Version | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version or current_version(spark, self.root)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.version)
