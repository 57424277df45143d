"""Products that customers may want, learned from what all customers bought."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.matches import best_matches
from starmart.operators.ordering import dense_index
from starmart.plans.star import Star
from starmart.session import checkpoint_dir

c = F.col

#: Settings of the factorisation: size of a taste, weight of a purchase against none, and how far tastes shrink.
FACTORS, PURCHASE_WEIGHT, SHRINKAGE, ROUNDS = 16, 20.0, 0.1, 10


def recommend_products(star: Star, wanted: int = 10) -> DataFrame:
    """``user_uuid, rank, product_code, score``: the ``wanted`` products that suit a customer best.

    Purchases are factorised into tastes of customers and traits of products
    (alternating least squares for implicit feedback).  Only products that are still
    available are learned from and recommended, and none that the customer has bought.
    Customers of whom only products no longer available are known get the best-sellers, with a null
    score.  A customer who has bought nearly all products gets fewer.
    """
    checkpoint_dir(star.orders.sparkSession)
    buyers = star.orders.where("user_uuid is not null").select("user_uuid").distinct()
    available = star.products.where("still_available").select("product_code").distinct()
    bought = (
        star.orders.where("user_uuid is not null").join(available, "product_code")
        .groupBy("user_uuid", "product_code").agg(F.count(F.lit(1)).cast("float").alias("purchases")).checkpoint()
    )
    best = bought.groupBy("product_code").agg(F.count(F.lit(1)).alias("buyers")).orderBy(F.desc("buyers"), "product_code").limit(wanted)
    if bought.isEmpty():
        return buyers.select("user_uuid", F.lit(1).alias("rank"), F.lit(None).cast("string").alias("product_code"), F.lit(None).cast("float").alias("score")).limit(0)

    # The factorisation wants whole numbers as names.
    users = dense_index(bought.groupBy("user_uuid").agg(F.collect_list("product_code").alias("known")), [c("user_uuid")], "user").withColumn("user", c("user").cast("int")).checkpoint()
    items = dense_index(bought.select("product_code").distinct(), [c("product_code")], "item").withColumn("item", c("item").cast("int")).checkpoint()
    known = bought.join(users.select("user_uuid", "user"), "user_uuid").join(items, "product_code").select("user", "item", "purchases").checkpoint()
    model = ALS(
        rank=FACTORS, maxIter=ROUNDS, regParam=SHRINKAGE, alpha=PURCHASE_WEIGHT, implicitPrefs=True, seed=1,
        userCol="user", itemCol="item", ratingCol="purchases",
    ).fit(known)

    tastes = model.userFactors.join(users, c("id") == c("user")).select(c("user_uuid").alias("seeker"), c("features").alias("vector"), "known")
    traits = model.itemFactors.join(items, c("id") == c("item")).select(c("product_code").alias("offer"), c("features").alias("vector"))
    personal = (
        best_matches(tastes, traits, wanted).select(c("seeker").alias("user_uuid"), F.posexplode("matches").alias("at", "m"))
        .select("user_uuid", (c("at") + 1).alias("rank"), c("m.offer").alias("product_code"), (-c("m.order")).alias("score"))
    )

    listed = best.agg(F.array_sort(F.collect_list(F.struct((-c("buyers")).alias("order"), "product_code"))).alias("best"))
    others = buyers.join(users, "user_uuid", "left_anti").join(F.broadcast(listed)).select("user_uuid", F.posexplode("best").alias("at", "b"))
    return personal.unionByName(others.select("user_uuid", (c("at") + 1).alias("rank"), "b.product_code", F.lit(None).cast("float").alias("score")))
