"""Who the customers are and how they buy."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.phones import international_number, phone_extension
from starmart.operators.components import connected_components
from starmart.operators.ordering import values_at_ranks
from starmart.plans.measures import money, sale_date
from starmart.plans.star import Star
from starmart.session import checkpoint_dir

c = F.col

#: Customers are scored from 1 to this.
SCORES = 5


def standardise_phone_numbers(star: Star) -> DataFrame:
    """Every customer row's phone number in international form, with its extension apart."""
    return star.users.select(
        "user_uuid", "phone_number",
        international_number(c("phone_number"), c("country_code")).alias("standard_number"),
        phone_extension(c("phone_number")).alias("extension"),
    )


def unify_customers(star: Star) -> DataFrame:
    """Customers registered under several ids, with one person id for all of them.

    Two ids belong to one person if they share an e-mail address, or both names and the date
    of birth; this carries over from id to id.  The person id is the least of the ids.
    """
    text = lambda name: F.nullif(F.trim(name), F.lit(""))
    users = star.users.where("user_uuid is not null")
    email = users.select("user_uuid", F.struct(text("email_address").alias("a"), F.lit(None).cast("string").alias("b"), F.lit(None).cast("date").alias("c")).alias("trait")).where("trait.a is not null")
    person = users.select("user_uuid", F.struct(text("first_name").alias("a"), text("last_name").alias("b"), c("date_of_birth").alias("c")).alias("trait")).where(
        "trait.a is not null and trait.b is not null and trait.c is not null"
    )
    traits = email.unionByName(person).distinct()
    # Every holder of a trait is linked to the least one, so a trait that many share costs one link each.
    first = traits.groupBy("trait").agg(F.min("user_uuid").alias("first"), F.count(F.lit(1)).alias("holders")).where("holders > 1")
    found = connected_components(traits.join(first, "trait").select("user_uuid", "first"), "user_uuid", "first")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("user_ids"))
    return found.join(sizes, "component").select(c("node").alias("user_uuid"), c("component").alias("person_id"), "user_ids")


def customer_retention(star: Star) -> DataFrame:
    """For customers by year of first purchase, how many bought in each year since.

    A customer's years are gathered in one row, a few dozen at most.
    """
    bought = star.orders.where("user_uuid is not null").select("user_uuid", "date_uuid").distinct()
    years = bought.join(star.sale_times.select("date_uuid", c("year").cast("int").alias("year")), "date_uuid").groupBy("user_uuid").agg(F.collect_set("year").alias("years"))
    active = years.select(F.array_min("years").alias("first_year"), F.explode("years").alias("year")).groupBy("first_year", "year").agg(F.count(F.lit(1)).alias("active_customers"))
    # All customers of a cohort bought in its first year.
    cohort = F.max(F.when(c("year") == c("first_year"), c("active_customers"))).over(Window.partitionBy("first_year"))
    return active.withColumn("cohort_customers", cohort).select(
        "first_year", "year", "cohort_customers", "active_customers", (c("active_customers") / c("cohort_customers")).alias("retained")
    )


def score_customers(star: Star) -> DataFrame:
    """Every buying customer's last sale, number of sales and revenue, each scored from 1 to 5.

    A score tells which fifth of all customers has lower values; equal values score equally.
    The four values that part the fifths are found exactly without sorting all
    customers in one task.
    """
    orders = star.orders.where("user_uuid is not null")
    priced = orders.join(star.products.select("product_code", "product_price"), "product_code")
    line = c("product_price") * F.coalesce("product_quantity", F.lit(0).cast("smallint"))
    per_sale = priced.groupBy("user_uuid", "date_uuid").agg(F.sum(line).alias("sales"))
    moments = star.sale_times.groupBy("date_uuid").agg(F.max(sale_date()).alias("sold"), F.count(F.lit(1)).alias("matches"))
    checkpoint_dir(orders.sparkSession)
    customers = (
        per_sale.join(moments, "date_uuid").groupBy("user_uuid")
        .agg(F.max("sold").alias("last_sale"), F.count(F.lit(1)).alias("sales"), money(F.sum(c("sales") * c("matches"))).alias("total_sales"))
        .checkpoint()
    )
    n = customers.count()
    ranks = [-(-k * n // SCORES) for k in range(1, SCORES)]
    scores = []
    for value, name in (("last_sale", "recency_score"), ("sales", "frequency_score"), ("total_sales", "spend_score")):
        # A customer has k fifths below if the value that ends the k-th fifth is lower.
        passed = [F.when(c(value) > F.lit(limit), 1).otherwise(0) for limit in values_at_ranks(customers, value, ranks)]
        scores.append(sum(passed, F.lit(1)).cast("int").alias(name))
    return customers.select("*", *scores)


#: What is known of a customer before a year: purchases one, two and three years earlier, and in all years together.
HISTORY = ["last_year", "second_year", "third_year", "past_purchases"]


def _history(yearly: DataFrame, year: int) -> DataFrame:
    """Customers with a purchase before ``year``: their purchases up to then, and those in it (``actual_purchases``)."""
    within = lambda condition: F.coalesce(F.sum(F.when(condition, c("purchases"))), F.lit(0))
    recent = [within(c("year") == year - k).alias(name) for k, name in enumerate(HISTORY[:3], 1)]
    known = yearly.where(c("year") <= year).groupBy("user_uuid").agg(
        *recent, within(c("year") < year).alias("past_purchases"), within(c("year") == year).alias("actual_purchases")
    )
    return known.where("past_purchases > 0")


def predict_customer_purchases(star: Star) -> DataFrame:
    """How many purchases each known customer makes in the latest year, predicted from the years before.

    A linear model learns from the year before the latest how purchases follow from earlier
    ones.  If no earlier customers are on record to learn from, a customer is expected to buy as often as in
    the year before.
    """
    checkpoint_dir(star.orders.sparkSession)
    bought = star.orders.where("user_uuid is not null").select("user_uuid", "date_uuid").distinct()
    years = star.sale_times.select("date_uuid", c("year").cast("int").alias("year")).distinct()
    yearly = bought.join(years, "date_uuid").groupBy("user_uuid", "year").agg(F.count(F.lit(1)).alias("purchases")).checkpoint()
    latest = yearly.agg(F.max("year")).first()[0] or 0
    vectors = VectorAssembler(inputCols=HISTORY, outputCol="features")
    known, training = vectors.transform(_history(yearly, latest)), vectors.transform(_history(yearly, latest - 1))
    if training.isEmpty():
        predicted = known.withColumn("prediction", c("last_year").cast("double"))
    else:
        predicted = LinearRegression(labelCol="actual_purchases", regParam=0.01).fit(training).transform(known)
    return predicted.select("user_uuid", "past_purchases", "actual_purchases", F.greatest("prediction", F.lit(0.0)).alias("expected_purchases"))
