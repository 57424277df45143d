"""Where stores lie to each other."""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.places import EARTH_RADIUS_KM, great_circle_km, is_on_globe, on_sphere
from starmart.plans.measures import money, sale_date
from starmart.plans.star import Star
from starmart.session import checkpoint_dir

c = F.col

#: Cells are halved until they hold about this many places on average, at most MAX_HALVINGS times.
PLACES_PER_CELL = 4
MAX_HALVINGS = 20


def located_stores(star: Star) -> DataFrame:
    """Distinct store codes with coordinates on the globe; the web portal has none."""
    return star.stores.where(c("store_code").isNotNull() & is_on_globe(c("latitude"), c("longitude"))).select("store_code", "latitude", "longitude").distinct()


def _cell(size: float) -> list:
    return [F.floor(c(axis) / size).alias(f"cell_{axis}") for axis in "xyz"]


def _around(places: DataFrame, size: float) -> DataFrame:
    """Each place once for its own cell and once for every neighbouring one."""
    steps = F.explode(F.array(*[F.struct(*[F.lit(step).alias(axis) for axis, step in zip("xyz", move)]) for move in product((-1, 0, 1), repeat=3)]))
    return places.select("*", *_cell(size), steps.alias("step")).select(*places.columns, *[(c(f"cell_{axis}") + c(f"step.{axis}")).alias(f"cell_{axis}") for axis in "xyz"])


def _starting_size(places: DataFrame) -> float:
    """The largest cell size, 2 halved some times, at which few places share a cell."""
    sizes = [2 / 2**k for k in range(MAX_HALVINGS)]
    cells = places.agg(F.count(F.lit(1)), *[F.approx_count_distinct(F.struct(*_cell(size))) for size in sizes]).first()
    return next((size for size, used in zip(sizes, cells[1:]) if cells[0] <= PLACES_PER_CELL * used), sizes[-1])


def nearest_stores(star: Star) -> DataFrame:
    """For every physical store the nearest store with another code, and its distance.

    Places are points on a sphere in cubic cells.  The nearest one among a store's own and
    neighbouring cells is proven nearest if it is no farther than a cell is wide.  Stores without
    such a neighbour look again in cells four times as wide, until one cell spans the
    sphere.  Stores at one place are compared by code alone, however many there are.
    """
    stores = located_stores(star)
    checkpoint_dir(stores.sparkSession)
    x, y, z = on_sphere(c("latitude"), c("longitude"))
    # The two least codes suffice: one of them differs from any given store.
    first = stores.groupBy("latitude", "longitude").agg(F.min("store_code").alias("first"), F.max("store_code").alias("last"))
    second = stores.join(first, ["latitude", "longitude"]).where(c("store_code") > c("first")).groupBy("latitude", "longitude").agg(F.min("store_code").alias("second"))
    places = first.join(second, ["latitude", "longitude"], "left").select("latitude", "longitude", "first", "second", x.alias("x"), y.alias("y"), z.alias("z")).checkpoint()

    # Stores with another one at the same place.
    placed = stores.join(places, ["latitude", "longitude"])
    other = F.when(c("first") != c("store_code"), c("first")).otherwise(c("second"))
    found = [placed.where("second is not null").select("store_code", "latitude", "longitude", other.alias("nearest_store_code"), F.lit(0.0).alias("distance_km"))]
    alone = placed.where("second is null").select("store_code", "latitude", "longitude", "x", "y", "z")

    size = _starting_size(places)
    key = ["store_code", "latitude", "longitude"]
    while True:
        around = _around(alone, size)
        near = places.select(*_cell(size), c("latitude").alias("to_latitude"), c("longitude").alias("to_longitude"), "first", "second")
        pairs = around.join(near, [f"cell_{axis}" for axis in "xyz"]).withColumn("code", other).where("code is not null")
        distance = great_circle_km(c("latitude"), c("longitude"), c("to_latitude"), c("to_longitude"))
        # Rounding to micrometres lets equal distances tie whatever the order of the points.
        best = pairs.groupBy(key).agg(F.min(F.struct(F.round(distance, 9).alias("rounded"), c("code"), distance.alias("km"))).alias("best"))
        proven = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, size * 0.999999 / 2))
        last = size >= 2
        done = best.where(F.lit(last) | (c("best.km") <= proven)).select(*key, c("best.code").alias("nearest_store_code"), c("best.km").alias("distance_km")).checkpoint()
        found.append(done)
        alone = alone.join(done, key, "left_anti").checkpoint()
        if last or alone.isEmpty():
            break
        size *= 4
    found.append(alone.select(*key, F.lit(None).cast("string").alias("nearest_store_code"), F.lit(None).cast("double").alias("distance_km")))
    return reduce(DataFrame.unionByName, found)


#: Stores this near are neighbours.
NEIGHBOUR_KM = 50


def new_store_impact(star: Star) -> DataFrame:
    """For every store opening, the revenue of neighbouring stores in the year before and the year after.

    Neighbours are other store codes within ``NEIGHBOUR_KM`` that were open all of the year
    before.  Stores without neighbours, or whose two years reach beyond the recorded sales, are left out.
    """
    x, y, z = on_sphere(c("latitude"), c("longitude"))
    stores = star.stores.where(c("store_code").isNotNull() & c("opening_date").isNotNull() & is_on_globe(c("latitude"), c("longitude")))
    stores = stores.select("store_code", "opening_date", "latitude", "longitude").distinct()
    recorded = star.sale_times.agg(F.min(sale_date()).alias("first_day"), F.max(sale_date()).alias("last_day"))
    opened = stores.withColumns({"from_day": F.add_months("opening_date", -12), "to_day": F.date_sub(F.add_months("opening_date", 12), 1)})
    opened = opened.join(F.broadcast(recorded), (c("from_day") >= c("first_day")) & (c("to_day") <= c("last_day"))).drop("first_day", "last_day")

    # Places within reach of each other lie in the same cell or in neighbouring ones.
    size = 2 * math.sin(NEIGHBOUR_KM / EARTH_RADIUS_KM / 2) * 1.000001
    place = {"x": x, "y": y, "z": z}
    others = stores.withColumns(place).select(
        *_cell(size), c("store_code").alias("neighbour"), c("opening_date").alias("neighbour_opened"), c("latitude").alias("to_latitude"), c("longitude").alias("to_longitude")
    )
    near = great_circle_km(c("latitude"), c("longitude"), c("to_latitude"), c("to_longitude")) <= NEIGHBOUR_KM
    pairs = _around(opened.withColumns(place), size).join(others, [f"cell_{axis}" for axis in "xyz"])
    pairs = pairs.where((c("neighbour") != c("store_code")) & (c("neighbour_opened") <= c("from_day")) & near).select(*opened.columns, "neighbour").distinct()

    line = c("product_price") * F.coalesce("product_quantity", F.lit(0).cast("smallint"))
    sold = star.orders.join(star.products.select("product_code", "product_price"), "product_code").groupBy("store_code", "date_uuid").agg(F.sum(line).alias("sales"))
    daily = sold.join(star.sale_times.select("date_uuid", sale_date().alias("day")), "date_uuid").groupBy(c("store_code").alias("neighbour"), "day").agg(F.sum("sales").alias("sales"))
    dated = pairs.join(daily, "neighbour").where(c("day").between(c("from_day"), c("to_day")))
    key = ["store_code", "opening_date", "latitude", "longitude"]
    before, after = (F.sum(F.when(when, c("sales"))) for when in (c("day") < c("opening_date"), c("day") >= c("opening_date")))
    # Neighbours and sales are grouped together, so stores whose neighbours sold nothing stay.
    both = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("neighbours")).unionByName(dated.groupBy(key).agg(before.alias("before"), after.alias("after")), allowMissingColumns=True)
    total = lambda name: money(F.coalesce(F.sum(name), F.lit(0)))
    return both.groupBy(key).agg(F.sum("neighbours").alias("neighbours"), total("before").alias("sales_before"), total("after").alias("sales_after"))
