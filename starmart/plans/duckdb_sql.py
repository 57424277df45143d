"""Independent SQL (DuckDB dialect) over the raw source tables, registered as
views under their own names.

It restates the store, product and order cleaning rules and several reports
independently of the Spark code, so the tests can compare the two engines.
"""

from __future__ import annotations

# Date layouts in the order they are tried (month first for ambiguous slashes).
_LAYOUTS = [
    "%Y-%m-%d", "%Y/%m/%d", "%Y %B %d", "%Y %b %d", "%B %Y %d", "%b %Y %d", "%d %B %Y", "%d %b %Y",
    "%Y-%m-%d %H:%M:%S", "%m/%d/%Y", "%d/%m/%Y",
]


def _parse(col: str) -> str:
    return "coalesce(" + ", ".join(f"CAST(try_strptime({col}, '{f}') AS DATE)" for f in _LAYOUTS) + ")"


_HEX = "[0-9a-fA-F]{4}(-?[0-9a-fA-F]{4}){7}"


def _bad_uuid(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT regexp_full_match({col}, '(\\{{{_HEX}\\}}|{_HEX})'))"


def _canonical_uuid(col: str) -> str:
    h = f"lower(regexp_replace({col}, '[{{}}-]', '', 'g'))"
    return (
        f"CASE WHEN NOT {_bad_uuid(col)} THEN substr({h},1,8)||'-'||substr({h},9,4)||'-'||substr({h},13,4)"
        f"||'-'||substr({h},17,4)||'-'||substr({h},21,12) END"
    )


DIM_STORE_DETAILS_SQL = f"""
dim_store_details AS (
  SELECT replace(replace(address, chr(10), ', '), '/', '') AS address,
         CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(longitude AS DOUBLE) END AS longitude,
         locality, store_code, staff AS staff_numbers, opened AS opening_date, store_type,
         CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(latitude AS DOUBLE) END AS latitude,
         country_code, cont AS continent
  FROM (
    SELECT *, {_parse('opening_date')} AS opened,
           TRY_CAST(NULLIF(regexp_replace(staff_numbers, '[^0-9]', '', 'g'), '') AS SMALLINT) AS staff,
           replace(replace(continent, 'eeEurope', 'Europe'), 'eeAmerica', 'America') AS cont
    FROM store_details) s
  WHERE address IS DISTINCT FROM 'NULL'
    AND NOT coalesce(regexp_matches(continent, '\\p{{Nd}}'), false)
    AND address IS NOT NULL AND continent IS NOT NULL
    AND NOT (opening_date IS NOT NULL AND opened IS NULL)
    AND staff IS NOT NULL
    AND coalesce(length(store_code) <= 14, true) AND coalesce(length(country_code) <= 3, true)
    AND coalesce(length(locality) <= 255, true) AND coalesce(length(store_type) <= 255, true)
    AND coalesce(length(cont) <= 255, true)
)"""

_WEIGHT_KG = """CASE
    WHEN regexp_full_match(weight, '[0-9]+kg') THEN CAST(regexp_extract(weight, '^([0-9]+)kg$', 1) AS DOUBLE)
    WHEN regexp_full_match(weight, '[0-9]+ml') THEN CAST(regexp_extract(weight, '^([0-9]+)ml$', 1) AS DOUBLE) / 1000
    WHEN regexp_full_match(weight, '[0-9]+kg \\.') THEN CAST(regexp_extract(weight, '^([0-9]+)kg', 1) AS DOUBLE)
    WHEN regexp_full_match(weight, '[0-9]+oz') THEN CAST(regexp_extract(weight, '^([0-9]+)oz$', 1) AS DOUBLE) / 35.274
    WHEN regexp_full_match(weight, '[0-9]+g') THEN CAST(regexp_extract(weight, '^([0-9]+)g$', 1) AS DOUBLE) / 1000
    WHEN regexp_full_match(weight, '[0-9]+ x [0-9]+kg') THEN CAST(regexp_extract(weight, '^([0-9]+) x', 1) AS DOUBLE)
         * CAST(regexp_extract(weight, 'x ([0-9]+)kg$', 1) AS DOUBLE)
    WHEN regexp_full_match(weight, '[+-]?[0-9]+(\\.[0-9]+)?g') THEN CAST(regexp_extract(weight, '^(.*)g$', 1) AS DOUBLE) / 1000
    WHEN regexp_full_match(weight, '[+-]?[0-9]+(\\.[0-9]+)?kg') THEN CAST(regexp_extract(weight, '^(.*)kg$', 1) AS DOUBLE)
    WHEN regexp_full_match(weight, '[0-9]+ x [0-9]+g') THEN CAST(regexp_extract(weight, '^([0-9]+) x', 1) AS DOUBLE)
         * CAST(regexp_extract(weight, 'x ([0-9]+)g$', 1) AS DOUBLE) / 1000
    WHEN regexp_full_match(weight, '[0-9]+g \\.') THEN CAST(regexp_extract(weight, '^([0-9]+)g', 1) AS DOUBLE) / 1000
  END"""

DIM_PRODUCTS_SQL = f"""
dim_products AS (
  SELECT unnamed_0, product_name, price AS product_price, kg AS weight_in_kg, category, "EAN", added AS date_added,
         {_canonical_uuid('uuid')} AS uuid, removed IS DISTINCT FROM 'Removed' AS still_available, product_code,
         CASE WHEN kg < 2 THEN 'Light' WHEN kg < 40 THEN 'Mid-Sized' WHEN kg < 140 THEN 'Heavy'
              WHEN kg >= 140 THEN 'Truck_Required' END AS weight_class
  FROM (
    SELECT *, {_WEIGHT_KG} AS kg,
           CASE WHEN regexp_full_match(replace(product_price, '£', ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                THEN TRY_CAST(round(CAST(replace(product_price, '£', '') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS price,
           {_parse('date_added')} AS added
    FROM products) p
  WHERE kg IS NOT NULL AND price IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    AND "EAN" IS NOT NULL AND date_added IS NOT NULL AND uuid IS NOT NULL AND product_code IS NOT NULL
    AND added IS NOT NULL AND NOT {_bad_uuid('uuid')}
)"""

ORDERS_SQL = f"""
fact AS (
  SELECT {_canonical_uuid('date_uuid')} AS date_uuid, {_canonical_uuid('user_uuid')} AS user_uuid,
         CAST(card_number AS VARCHAR) AS card_number, store_code, product_code,
         CAST(product_quantity AS SMALLINT) AS product_quantity
  FROM orders_table
  WHERE NOT {_bad_uuid('date_uuid')} AND NOT {_bad_uuid('user_uuid')}
    AND (product_quantity IS NULL OR product_quantity BETWEEN -32768 AND 32767)
    AND coalesce(length(store_code) <= 14, true) AND coalesce(length(product_code) <= 14, true)
)"""

STORES_BY_COUNTRY_SQL = f"""WITH {DIM_STORE_DETAILS_SQL}
SELECT CASE WHEN country_code = 'DE' THEN 'Germany' WHEN country_code = 'US' THEN 'America'
            WHEN country_code = 'GB' THEN 'United Kingdom' ELSE 'Online' END AS country,
       count(*) AS total_no_stores
FROM dim_store_details GROUP BY country_code"""

TOP_STORE_LOCALITIES_SQL = f"""WITH {DIM_STORE_DETAILS_SQL}
SELECT locality, count(*) AS total_no_stores FROM dim_store_details GROUP BY locality
ORDER BY total_no_stores DESC, locality ASC NULLS LAST LIMIT 7"""

STAFF_BY_COUNTRY_SQL = f"""WITH {DIM_STORE_DETAILS_SQL}
SELECT CAST(sum(staff_numbers) AS BIGINT) AS total_staff_numbers, country_code FROM dim_store_details
GROUP BY country_code ORDER BY total_staff_numbers DESC NULLS FIRST, country_code ASC NULLS LAST"""

SALES_BY_CHANNEL_SQL = f"""WITH {DIM_STORE_DETAILS_SQL}, {ORDERS_SQL}
SELECT count(*) AS number_of_sales, CAST(sum(product_quantity) AS BIGINT) AS product_quantity_count,
       CASE WHEN store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location
FROM fact JOIN dim_store_details USING (store_code) GROUP BY location ORDER BY number_of_sales, location"""

REVENUE_BY_CATEGORY_SQL = f"""WITH {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT category, count(*) AS orders, CAST(sum(product_quantity) AS BIGINT) AS units,
       CAST(round(sum(product_price * product_quantity), 2) AS DECIMAL(38,2)) AS total_sales
FROM fact JOIN dim_products USING (product_code) GROUP BY category"""

PRODUCTS_BY_WEIGHT_CLASS_SQL = f"""WITH {DIM_PRODUCTS_SQL}
SELECT weight_class, count(*) AS products, CAST(sum(CAST(weight_in_kg AS DECIMAL(38,12))) AS DOUBLE) AS total_weight_kg
FROM dim_products GROUP BY weight_class"""

COUNTRY_STORE_TYPE_SALES_SQL = f"""WITH {DIM_STORE_DETAILS_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT CAST(round(sum(product_price * product_quantity), 2) AS DECIMAL(38,2)) AS total_sales, s.store_type, s.country_code
FROM dim_store_details s JOIN fact USING (store_code) JOIN dim_products USING (product_code)
WHERE s.country_code = 'DE' GROUP BY s.store_type, s.country_code ORDER BY total_sales, store_type"""

DUCKDB_SQL = {
    "stores_by_country": STORES_BY_COUNTRY_SQL,
    "top_store_localities": TOP_STORE_LOCALITIES_SQL,
    "staff_by_country": STAFF_BY_COUNTRY_SQL,
    "sales_by_channel": SALES_BY_CHANNEL_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "products_by_weight_class": PRODUCTS_BY_WEIGHT_CLASS_SQL,
    "country_store_type_sales": COUNTRY_STORE_TYPE_SALES_SQL,
}

_MOMENT_TEXT = "year || '-' || month || '-' || day || ' ' || timestamp"

DIM_DATE_TIMES_SQL = f"""
dim_date_times AS (
  SELECT DISTINCT timestamp, CAST(CAST(month AS INTEGER) AS VARCHAR) AS month,
         CAST(CAST(year AS INTEGER) AS VARCHAR) AS year, CAST(CAST(day AS INTEGER) AS VARCHAR) AS day,
         time_period, {_canonical_uuid('date_uuid')} AS date_uuid
  FROM date_details
  WHERE timestamp IS NOT NULL AND NOT regexp_matches(timestamp, '\\p{{L}}')
    AND regexp_full_match(year, '[+-]?[0-9]{{1,18}}') AND regexp_full_match(month, '[+-]?[0-9]{{1,18}}')
    AND regexp_full_match(day, '[+-]?[0-9]{{1,18}}')
    AND regexp_full_match(timestamp, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND TRY_CAST(year AS INTEGER) BETWEEN 1 AND 9999
    AND try_strptime(CAST(year AS INTEGER) || '-' || CAST(month AS INTEGER) || '-' || CAST(day AS INTEGER)
                     || ' ' || timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND coalesce(length(time_period) <= 12, true) AND NOT {_bad_uuid('date_uuid')}
)"""

TOP_SALES_MONTHS_SQL = f"""WITH {DIM_DATE_TIMES_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT CAST(round(sum(p.product_price * f.product_quantity), 2) AS DECIMAL(38,2)) AS total_sales, d.month
FROM fact f JOIN dim_date_times d USING (date_uuid) JOIN dim_products p USING (product_code)
GROUP BY d.month ORDER BY total_sales DESC, CAST(d.month AS INTEGER), d.month LIMIT 6"""

SALES_PACE_BY_YEAR_SQL = f"""WITH {DIM_DATE_TIMES_SQL},
moments AS (SELECT year, strptime({_MOMENT_TEXT}, '%Y-%m-%d %H:%M:%S') AS t FROM dim_date_times),
gaps AS (SELECT year, epoch(t) - epoch(lag(t) OVER (ORDER BY t)) AS gap FROM moments)
SELECT year, avg(gap) AS actual_time_taken FROM gaps GROUP BY year
ORDER BY actual_time_taken DESC NULLS FIRST, CAST(year AS INTEGER), year LIMIT 5"""

DUCKDB_SQL.update(
    {
        "top_sales_months": TOP_SALES_MONTHS_SQL,
        "sales_pace_by_year": SALES_PACE_BY_YEAR_SQL,
    }
)

TOP_SALES_YEAR_MONTHS_SQL = f"""WITH {DIM_DATE_TIMES_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT CAST(round(sum(p.product_price * f.product_quantity), 2) AS DECIMAL(38,2)) AS total_sales, d.year, d.month
FROM fact f JOIN dim_products p USING (product_code) JOIN dim_date_times d USING (date_uuid)
GROUP BY d.year, d.month
ORDER BY total_sales DESC, CAST(d.year AS INTEGER), CAST(d.month AS INTEGER), d.year, d.month LIMIT 10"""

REVENUE_BY_STORE_SQL = f"""WITH {DIM_STORE_DETAILS_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT s.store_code, s.store_type, s.country_code, count(*) AS orders, CAST(sum(f.product_quantity) AS BIGINT) AS units,
       CAST(round(sum(p.product_price * f.product_quantity), 2) AS DECIMAL(38,2)) AS total_sales
FROM fact f JOIN dim_store_details s USING (store_code) JOIN dim_products p USING (product_code)
GROUP BY s.store_code, s.store_type, s.country_code"""

SALES_BY_TIME_PERIOD_SQL = f"""WITH {DIM_DATE_TIMES_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT d.time_period, count(*) AS orders, CAST(sum(f.product_quantity) AS BIGINT) AS units,
       CAST(round(sum(p.product_price * f.product_quantity), 2) AS DECIMAL(38,2)) AS total_sales
FROM fact f JOIN dim_date_times d USING (date_uuid) JOIN dim_products p USING (product_code)
GROUP BY d.time_period"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {ORDERS_SQL},
sizes AS (SELECT date_uuid, count(*) AS size FROM fact WHERE date_uuid IS NOT NULL GROUP BY date_uuid)
SELECT size AS lines_per_basket, count(*) AS baskets, size * count(*) AS lines FROM sizes GROUP BY size"""

DUPLICATE_ORDER_ROWS_SQL = """
SELECT level_0, "index", count(*) AS copies FROM orders_table
GROUP BY level_0, "index", date_uuid, first_name, last_name, user_uuid, card_number, store_code,
         product_code, col_1, product_quantity
HAVING count(*) > 1"""

DUCKDB_SQL.update(
    {
        "top_sales_year_months": TOP_SALES_YEAR_MONTHS_SQL,
        "revenue_by_store": REVENUE_BY_STORE_SQL,
        "sales_by_time_period": SALES_BY_TIME_PERIOD_SQL,
        "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
        "duplicate_order_rows": DUPLICATE_ORDER_ROWS_SQL,
    }
)

_DAY_FIRST_LAYOUTS = _LAYOUTS[:-2] + ["%d/%m/%Y", "%m/%d/%Y"]


def _parse_day_first(col: str) -> str:
    return "coalesce(" + ", ".join(f"CAST(try_strptime({col}, '{f}') AS DATE)" for f in _DAY_FIRST_LAYOUTS) + ")"


DIM_USERS_SQL = f"""
dim_users AS (
  SELECT lower(first_name) AS first_name, lower(last_name) AS last_name, dob AS date_of_birth,
         lower(company) AS company, lower(email_address) AS email_address,
         replace(replace(lower(address), chr(10), ', '), '/', '') AS address, country, code AS country_code,
         phone_number, joined AS join_date, {_canonical_uuid('user_uuid')} AS user_uuid
  FROM (SELECT *, {_parse('date_of_birth')} AS dob, {_parse('join_date')} AS joined,
               replace(country_code, 'GGB', 'GB') AS code FROM legacy_users) u
  WHERE first_name IS NOT NULL AND first_name <> 'NULL' AND NOT regexp_matches(first_name, '\\p{{Nd}}')
    AND NOT (date_of_birth IS NOT NULL AND dob IS NULL) AND NOT (join_date IS NOT NULL AND joined IS NULL)
    AND NOT {_bad_uuid('user_uuid')}
    AND coalesce(length(first_name) <= 255, true) AND coalesce(length(last_name) <= 255, true)
    AND coalesce(length(code) <= 3, true)
)"""

DIM_CARD_DETAILS_SQL = f"""
dim_card_details AS (
  SELECT CASE WHEN ltrim(digits, '0') = '' THEN '0' ELSE ltrim(digits, '0') END AS card_number,
         expiry_date, card_provider, paid AS date_payment_confirmed
  FROM (SELECT *, replace(card_number, '?', '') AS digits, {_parse_day_first('date_payment_confirmed')} AS paid
        FROM card_details) c
  WHERE card_number IS NOT NULL AND expiry_date IS NOT NULL AND card_provider IS NOT NULL
    AND date_payment_confirmed IS NOT NULL
    AND regexp_full_match(digits, '[0-9]+')
    AND length(CASE WHEN ltrim(digits, '0') = '' THEN '0' ELSE ltrim(digits, '0') END) <= 19
    AND paid IS NOT NULL AND length(expiry_date) <= 5
)"""

_MONEY = "CAST(round(sum(p.product_price * f.product_quantity), 2) AS DECIMAL(38,2))"

CARD_PROVIDER_MIX_SQL = f"""WITH {DIM_CARD_DETAILS_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT c.card_provider, count(DISTINCT f.card_number) AS cards, count(*) AS orders,
       CAST(sum(f.product_quantity) AS BIGINT) AS units, {_MONEY} AS total_sales
FROM fact f JOIN dim_card_details c USING (card_number) JOIN dim_products p USING (product_code)
GROUP BY c.card_provider"""

REVENUE_BY_CUSTOMER_COUNTRY_SQL = f"""WITH {DIM_USERS_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT u.country_code, count(DISTINCT f.user_uuid) AS customers, count(*) AS orders,
       CAST(sum(f.product_quantity) AS BIGINT) AS units, {_MONEY} AS total_sales
FROM fact f JOIN dim_users u USING (user_uuid) JOIN dim_products p USING (product_code)
GROUP BY u.country_code"""

INACTIVE_CUSTOMERS_SQL = f"""WITH {DIM_USERS_SQL}, {ORDERS_SQL}
SELECT u.country_code, count(*) AS users,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.user_uuid = u.user_uuid)) AS inactive_users
FROM dim_users u GROUP BY u.country_code"""

CHECK_FOREIGN_KEYS_SQL = f"""WITH {DIM_USERS_SQL}, {DIM_CARD_DETAILS_SQL}, {DIM_STORE_DETAILS_SQL}, {DIM_PRODUCTS_SQL},
{DIM_DATE_TIMES_SQL}, {ORDERS_SQL}
SELECT 'card_number' AS column_name, card_number AS key_value, count(*) AS rows FROM fact
WHERE card_number IS NOT NULL AND card_number NOT IN (SELECT card_number FROM dim_card_details WHERE card_number IS NOT NULL)
GROUP BY card_number
UNION ALL
SELECT 'date_uuid', date_uuid, count(*) FROM fact
WHERE date_uuid IS NOT NULL AND date_uuid NOT IN (SELECT date_uuid FROM dim_date_times WHERE date_uuid IS NOT NULL)
GROUP BY date_uuid
UNION ALL
SELECT 'product_code', product_code, count(*) FROM fact
WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_products WHERE product_code IS NOT NULL)
GROUP BY product_code
UNION ALL
SELECT 'store_code', store_code, count(*) FROM fact
WHERE store_code IS NOT NULL AND store_code NOT IN (SELECT store_code FROM dim_store_details WHERE store_code IS NOT NULL)
GROUP BY store_code
UNION ALL
SELECT 'user_uuid', user_uuid, count(*) FROM fact
WHERE user_uuid IS NOT NULL AND user_uuid NOT IN (SELECT user_uuid FROM dim_users WHERE user_uuid IS NOT NULL)
GROUP BY user_uuid"""

UNSOLD_PRODUCTS_SQL = f"""WITH {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT product_code, category, still_available FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.product_code = p.product_code)"""

REVENUE_BY_WEIGHT_CLASS_SQL = f"""WITH {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT p.weight_class, count(*) AS orders, CAST(sum(f.product_quantity) AS BIGINT) AS units, {_MONEY} AS total_sales,
       CAST(sum(CAST(p.weight_in_kg * f.product_quantity AS DECIMAL(38,12))) AS DOUBLE) AS shipped_kg
FROM fact f JOIN dim_products p USING (product_code) GROUP BY p.weight_class"""

DUCKDB_SQL.update(
    {
        "card_provider_mix": CARD_PROVIDER_MIX_SQL,
        "revenue_by_customer_country": REVENUE_BY_CUSTOMER_COUNTRY_SQL,
        "inactive_customers": INACTIVE_CUSTOMERS_SQL,
        "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
        "unsold_products": UNSOLD_PRODUCTS_SQL,
        "revenue_by_weight_class": REVENUE_BY_WEIGHT_CLASS_SQL,
    }
)

_LINES = "fact f JOIN dim_products p USING (product_code)"
_MEASURES = f"count(*) AS orders, CAST(sum(f.product_quantity) AS BIGINT) AS units, {_MONEY} AS total_sales"
_SALE_DATE = "make_date(CAST(d.year AS INTEGER), CAST(d.month AS INTEGER), CAST(d.day AS INTEGER))"

LOAD_USERS_SQL = f"WITH {DIM_USERS_SQL} SELECT * FROM dim_users"
LOAD_CARD_DETAILS_SQL = f"WITH {DIM_CARD_DETAILS_SQL} SELECT * FROM dim_card_details"
LOAD_STORE_DETAILS_SQL = f"""WITH {DIM_STORE_DETAILS_SQL}
SELECT address, longitude, locality, store_code, staff_numbers, opening_date, store_type, latitude, country_code, continent
FROM dim_store_details"""
LOAD_PRODUCTS_SQL = f"""WITH {DIM_PRODUCTS_SQL}
SELECT product_name, product_price, weight_in_kg, category, "EAN", date_added, uuid, still_available, product_code, weight_class
FROM dim_products"""
LOAD_ORDERS_SQL = f"WITH {ORDERS_SQL} SELECT * FROM fact"
LOAD_SALE_TIMES_SQL = f"WITH {DIM_DATE_TIMES_SQL} SELECT * FROM dim_date_times"

DAILY_SALES_SQL = f"""WITH {DIM_DATE_TIMES_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT {_SALE_DATE} AS sale_date, {_MEASURES} FROM {_LINES} JOIN dim_date_times d USING (date_uuid) GROUP BY 1"""

SALES_BY_HOUR_SQL = f"""WITH {DIM_DATE_TIMES_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT CAST(substr(d.timestamp, 1, 2) AS INTEGER) AS hour, {_MEASURES}
FROM {_LINES} JOIN dim_date_times d USING (date_uuid) GROUP BY 1"""

SALES_BY_WEEKDAY_SQL = f"""WITH {DIM_DATE_TIMES_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT CAST(isodow({_SALE_DATE}) AS INTEGER) AS weekday, {_MEASURES}
FROM {_LINES} JOIN dim_date_times d USING (date_uuid) GROUP BY 1"""

REVENUE_BY_COUNTRY_MONTH_SQL = f"""WITH {DIM_STORE_DETAILS_SQL}, {DIM_DATE_TIMES_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT s.country_code, d.year, d.month, {_MEASURES}
FROM {_LINES} JOIN dim_store_details s USING (store_code) JOIN dim_date_times d USING (date_uuid)
GROUP BY s.country_code, d.year, d.month"""

MONTHLY_REVENUE_RUNNING_TOTAL_SQL = f"""WITH {DIM_DATE_TIMES_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL},
m AS (SELECT d.year, d.month, sum(p.product_price * f.product_quantity) AS sales
      FROM {_LINES} JOIN dim_date_times d USING (date_uuid) GROUP BY d.year, d.month)
SELECT year, month, CAST(round(sales, 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(round(sum(sales) OVER (PARTITION BY year ORDER BY CAST(month AS INTEGER)
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2)) AS running_total
FROM m"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""WITH {DIM_DATE_TIMES_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL},
y AS (SELECT d.year, CAST(d.year AS INTEGER) AS n, {_MONEY} AS total_sales
      FROM {_LINES} JOIN dim_date_times d USING (date_uuid) GROUP BY d.year)
SELECT a.year, a.total_sales, b.total_sales AS previous_year_sales,
       CASE WHEN b.total_sales <> 0 THEN CAST(a.total_sales - b.total_sales AS DOUBLE) / CAST(b.total_sales AS DOUBLE) * 100 END
       AS growth_pct
FROM y a LEFT JOIN y b ON b.n = a.n - 1"""

TOP_STORES_PER_MONTH_SQL = f"""WITH {DIM_DATE_TIMES_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL},
m AS (SELECT d.year, d.month, f.store_code, {_MONEY} AS total_sales
      FROM {_LINES} JOIN dim_date_times d USING (date_uuid) GROUP BY d.year, d.month, f.store_code),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total_sales DESC NULLS LAST,
                                   store_code ASC NULLS LAST) AS store_rank FROM m)
SELECT year, month, CAST(store_rank AS INTEGER) AS store_rank, store_code, total_sales FROM r WHERE store_rank <= 3"""

TOP_CUSTOMERS_SQL = f"""WITH {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT f.user_uuid, {_MEASURES} FROM {_LINES} GROUP BY f.user_uuid
ORDER BY total_sales DESC NULLS LAST, user_uuid ASC NULLS LAST LIMIT 10"""

AVERAGE_BASKET_BY_STORE_TYPE_SQL = f"""WITH {DIM_STORE_DETAILS_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT s.store_type, count(*) AS orders,
       CAST(sum(f.product_quantity) AS DOUBLE) / count(f.product_quantity) AS avg_units,
       CAST(sum(p.product_price * f.product_quantity) AS DOUBLE) / count(p.product_price * f.product_quantity) AS avg_row_sales
FROM {_LINES} JOIN dim_store_details s USING (store_code) GROUP BY s.store_type"""

REMOVED_PRODUCTS_STILL_SELLING_SQL = f"""WITH {DIM_PRODUCTS_SQL}, {ORDERS_SQL}
SELECT p.product_code, {_MEASURES} FROM {_LINES} WHERE NOT p.still_available GROUP BY p.product_code"""

_PER_STORE = f"s2 AS (SELECT f.store_code, sum(p.product_price * f.product_quantity) AS sales FROM {_LINES} GROUP BY f.store_code)"

REVENUE_PER_STAFF_MEMBER_SQL = f"""WITH {DIM_STORE_DETAILS_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}, {_PER_STORE}
SELECT s.store_code, s.staff_numbers, CAST(round(coalesce(s2.sales, 0), 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(round(coalesce(s2.sales, 0), 2) AS DOUBLE) / s.staff_numbers AS sales_per_staff
FROM dim_store_details s LEFT JOIN s2 USING (store_code) WHERE s.staff_numbers > 0"""

STORE_OPENING_COHORTS_SQL = f"""WITH {DIM_STORE_DETAILS_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}, {_PER_STORE}
SELECT CAST(year(s.opening_date) AS INTEGER) AS opening_year, count(*) AS stores,
       CAST(round(coalesce(sum(s2.sales), 0), 2) AS DECIMAL(38,2)) AS total_sales
FROM dim_store_details s LEFT JOIN s2 USING (store_code) GROUP BY 1"""

_PER_USER = f"""pu AS (SELECT f.user_uuid, sum(p.product_price * f.product_quantity) AS sales FROM {_LINES}
                WHERE f.user_uuid IS NOT NULL GROUP BY f.user_uuid)"""

USER_JOIN_COHORTS_SQL = f"""WITH {DIM_USERS_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}, {_PER_USER},
buyers AS (SELECT DISTINCT user_uuid FROM fact WHERE user_uuid IS NOT NULL)
SELECT CAST(year(u.join_date) AS INTEGER) AS join_year, count(*) AS users,
       count(DISTINCT CASE WHEN b.user_uuid IS NOT NULL THEN u.user_uuid END) AS buying_users,
       CAST(round(coalesce(sum(pu.sales), 0), 2) AS DECIMAL(38,2)) AS total_sales
FROM dim_users u LEFT JOIN buyers b ON b.user_uuid = u.user_uuid LEFT JOIN pu ON pu.user_uuid = u.user_uuid
GROUP BY 1"""

CUSTOMER_BIRTH_DECADES_SQL = f"""WITH {DIM_USERS_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL}, {_PER_USER}
SELECT CAST(floor(year(u.date_of_birth) / 10) * 10 AS INTEGER) AS decade, count(DISTINCT u.user_uuid) AS customers,
       CAST(round(coalesce(sum(pu.sales), 0), 2) AS DECIMAL(38,2)) AS total_sales
FROM dim_users u LEFT JOIN pu ON pu.user_uuid = u.user_uuid GROUP BY 1"""

STORE_TYPE_SHARE_SQL = f"""WITH {DIM_STORE_DETAILS_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL},
total AS (SELECT count(*) AS n FROM fact)
SELECT {_MONEY} AS total_sales, s.store_type, (200 * count(*) + max(total.n)) // (2 * max(total.n)) AS "percentage_total(%)"
FROM {_LINES} JOIN dim_store_details s USING (store_code), total GROUP BY s.store_type"""

CHECK_PRIMARY_KEYS_SQL = f"""WITH {DIM_USERS_SQL}, {DIM_CARD_DETAILS_SQL}, {DIM_STORE_DETAILS_SQL}, {DIM_PRODUCTS_SQL},
{DIM_DATE_TIMES_SQL},
k AS (SELECT 'dim_card_details' AS table_name, card_number AS key_value FROM dim_card_details
      UNION ALL SELECT 'dim_date_times', date_uuid FROM dim_date_times
      UNION ALL SELECT 'dim_products', product_code FROM dim_products
      UNION ALL SELECT 'dim_store_details', store_code FROM dim_store_details
      UNION ALL SELECT 'dim_users', user_uuid FROM dim_users)
SELECT table_name, key_value, count(*) AS rows FROM k GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL"""

CONFORM_STAR_SQL = f"""WITH pk AS ({CHECK_PRIMARY_KEYS_SQL}), fk AS ({CHECK_FOREIGN_KEYS_SQL}),
c(constraint_kind, table_name, column_name) AS (VALUES
  ('primary', 'dim_card_details', 'card_number'), ('primary', 'dim_date_times', 'date_uuid'),
  ('primary', 'dim_products', 'product_code'), ('primary', 'dim_store_details', 'store_code'),
  ('primary', 'dim_users', 'user_uuid'), ('foreign', 'orders_table', 'card_number'),
  ('foreign', 'orders_table', 'date_uuid'), ('foreign', 'orders_table', 'product_code'),
  ('foreign', 'orders_table', 'store_code'), ('foreign', 'orders_table', 'user_uuid'))
SELECT c.constraint_kind, c.table_name, c.column_name,
       CAST(CASE WHEN c.constraint_kind = 'primary' THEN (SELECT count(*) FROM pk WHERE pk.table_name = c.table_name)
                 ELSE (SELECT count(*) FROM fk WHERE fk.column_name = c.column_name) END AS BIGINT) AS violating_values,
       CAST(CASE WHEN c.constraint_kind = 'primary' THEN (SELECT coalesce(sum(rows), 0) FROM pk WHERE pk.table_name = c.table_name)
                 ELSE (SELECT coalesce(sum(rows), 0) FROM fk WHERE fk.column_name = c.column_name) END AS BIGINT) AS violating_rows
FROM c"""

CATEGORY_LEVELS_SQL = f"""WITH {DIM_USERS_SQL}, {DIM_CARD_DETAILS_SQL}, {DIM_STORE_DETAILS_SQL}, {DIM_PRODUCTS_SQL},
{DIM_DATE_TIMES_SQL},
v AS (SELECT 'dim_users' AS table_name, 'country' AS column_name, country AS value FROM dim_users
      UNION ALL SELECT 'dim_users', 'country_code', country_code FROM dim_users
      UNION ALL SELECT 'dim_card_details', 'card_provider', card_provider FROM dim_card_details
      UNION ALL SELECT 'dim_store_details', 'continent', continent FROM dim_store_details
      UNION ALL SELECT 'dim_store_details', 'store_type', store_type FROM dim_store_details
      UNION ALL SELECT 'dim_store_details', 'country_code', country_code FROM dim_store_details
      UNION ALL SELECT 'dim_products', 'category', category FROM dim_products
      UNION ALL SELECT 'dim_products', 'still_available', CAST(still_available AS VARCHAR) FROM dim_products
      UNION ALL SELECT 'dim_date_times', 'time_period', time_period FROM dim_date_times)
SELECT table_name, column_name, value, count(*) AS rows FROM v GROUP BY ALL"""

KEPT_SALE_ROWS_SQL = f"""kept AS (
  SELECT source_file, row_key, timestamp, CAST(CAST(month AS INTEGER) AS VARCHAR) AS month,
         CAST(CAST(year AS INTEGER) AS VARCHAR) AS year, CAST(CAST(day AS INTEGER) AS VARCHAR) AS day, time_period,
         {_canonical_uuid('date_uuid')} AS date_uuid,
         strptime(CAST(year AS INTEGER) || '-' || CAST(month AS INTEGER) || '-' || CAST(day AS INTEGER) || ' ' || timestamp,
                  '%Y-%m-%d %H:%M:%S') AS sale_moment
  FROM date_details
  WHERE timestamp IS NOT NULL AND NOT regexp_matches(timestamp, '\\p{{L}}')
    AND regexp_full_match(year, '[+-]?[0-9]{{1,18}}') AND regexp_full_match(month, '[+-]?[0-9]{{1,18}}')
    AND regexp_full_match(day, '[+-]?[0-9]{{1,18}}')
    AND regexp_full_match(timestamp, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND TRY_CAST(year AS INTEGER) BETWEEN 1 AND 9999
    AND try_strptime(CAST(year AS INTEGER) || '-' || CAST(month AS INTEGER) || '-' || CAST(day AS INTEGER)
                     || ' ' || timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND coalesce(length(time_period) <= 12, true) AND NOT {_bad_uuid('date_uuid')}
)"""

LATE_SALE_TIMES_SQL = f"""WITH {KEPT_SALE_ROWS_SQL},
per_file AS (SELECT source_file, max(sale_moment) AS newest FROM kept GROUP BY source_file),
bar AS (SELECT source_file, max(newest) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
        FROM per_file)
SELECT k.source_file, k.row_key, k.date_uuid, k.sale_moment,
       CAST(epoch(b.before) - epoch(k.sale_moment) AS BIGINT) AS lateness_seconds
FROM kept k JOIN bar b USING (source_file) WHERE k.sale_moment < b.before"""

REDELIVERED_SALE_TIMES_SQL = f"""WITH {KEPT_SALE_ROWS_SQL}
SELECT date_uuid, count(*) AS deliveries, min(source_file) AS first_file, max(source_file) AS last_file,
       count(DISTINCT (timestamp, month, year, day, time_period)) > 1 AS conflicting
FROM kept WHERE date_uuid IS NOT NULL GROUP BY date_uuid HAVING count(*) > 1"""

UNPARSEABLE_DATES_SQL = f"""
SELECT 'legacy_users' AS table_name, 'date_of_birth' AS column_name, date_of_birth AS raw_value, count(*) AS rows
FROM legacy_users WHERE date_of_birth IS NOT NULL AND {_parse('date_of_birth')} IS NULL GROUP BY date_of_birth
UNION ALL SELECT 'legacy_users', 'join_date', join_date, count(*) FROM legacy_users
WHERE join_date IS NOT NULL AND {_parse('join_date')} IS NULL GROUP BY join_date
UNION ALL SELECT 'store_details', 'opening_date', opening_date, count(*) FROM store_details
WHERE opening_date IS NOT NULL AND {_parse('opening_date')} IS NULL GROUP BY opening_date
UNION ALL SELECT 'products', 'date_added', date_added, count(*) FROM products
WHERE date_added IS NOT NULL AND {_parse('date_added')} IS NULL GROUP BY date_added
UNION ALL SELECT 'card_details', 'date_payment_confirmed', date_payment_confirmed, count(*) FROM card_details
WHERE date_payment_confirmed IS NOT NULL AND {_parse_day_first('date_payment_confirmed')} IS NULL
GROUP BY date_payment_confirmed"""

WEIGHT_NOTATION_MIX_SQL = """
SELECT CASE WHEN weight IS NULL THEN 'missing'
            WHEN regexp_full_match(weight, '[0-9]+kg') THEN 'Nkg'
            WHEN regexp_full_match(weight, '[0-9]+ml') THEN 'Nml'
            WHEN regexp_full_match(weight, '[0-9]+kg \\.') THEN 'Nkg .'
            WHEN regexp_full_match(weight, '[0-9]+oz') THEN 'Noz'
            WHEN regexp_full_match(weight, '[0-9]+g') THEN 'Ng'
            WHEN regexp_full_match(weight, '[0-9]+ x [0-9]+kg') THEN 'N x Mkg'
            WHEN regexp_full_match(weight, '[+-]?[0-9]+(\\.[0-9]+)?g') THEN 'Rg'
            WHEN regexp_full_match(weight, '[+-]?[0-9]+(\\.[0-9]+)?kg') THEN 'Rkg'
            WHEN regexp_full_match(weight, '[0-9]+ x [0-9]+g') THEN 'N x Mg'
            WHEN regexp_full_match(weight, '[0-9]+g \\.') THEN 'Ng .'
            ELSE 'unknown' END AS notation, count(*) AS lines
FROM products GROUP BY 1"""

DENSE_ROW_INDEX_SQL = f"""WITH {DIM_PRODUCTS_SQL}
SELECT unnamed_0, product_code, row_number() OVER (ORDER BY unnamed_0, product_code) - 1 AS row_index FROM dim_products"""

DROP_ROWS_BY_ID_SQL = "SELECT * FROM products WHERE unnamed_0 IS NULL OR unnamed_0 NOT IN (0, 1, 2)"

PATCH_CELLS_SQL = """
SELECT unnamed_0, product_name, product_price,
       CASE WHEN unnamed_0 = 2 THEN NULL ELSE weight END AS weight, category, "EAN",
       CASE WHEN unnamed_0 = 0 THEN '2018-10-22' WHEN unnamed_0 = 1 THEN '2017-09-06' ELSE date_added END AS date_added,
       uuid, removed, product_code
FROM products"""

FREQUENT_PRODUCT_PAIRS_SQL = f"""WITH {ORDERS_SQL},
inc AS (SELECT DISTINCT date_uuid, product_code FROM fact WHERE date_uuid IS NOT NULL AND product_code IS NOT NULL)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS baskets
FROM inc a JOIN inc b ON a.date_uuid = b.date_uuid AND a.product_code < b.product_code
GROUP BY 1, 2 ORDER BY baskets DESC, product_a, product_b LIMIT 20"""

WIDE_SALES_TABLE_SQL = f"""WITH {DIM_USERS_SQL}, {DIM_CARD_DETAILS_SQL}, {DIM_STORE_DETAILS_SQL}, {DIM_PRODUCTS_SQL},
{DIM_DATE_TIMES_SQL}, {ORDERS_SQL}
SELECT f.date_uuid, f.user_uuid, f.card_number, f.store_code, f.product_code, f.product_quantity,
       strptime(d.year || '-' || d.month || '-' || d.day || ' ' || d.timestamp, '%Y-%m-%d %H:%M:%S') AS sale_moment,
       s.store_type, s.country_code, u.country_code AS user_country_code, c.card_provider, p.category, p.product_price,
       CAST(p.product_price * f.product_quantity AS DECIMAL(18,2)) AS line_sales
FROM fact f JOIN dim_products p USING (product_code) JOIN dim_store_details s USING (store_code)
JOIN dim_date_times d USING (date_uuid) JOIN dim_users u USING (user_uuid) JOIN dim_card_details c USING (card_number)"""

SINK_TABLE_SQL = f"WITH {DIM_USERS_SQL} SELECT 'dim_users' AS table_name, count(*) AS rows_written FROM dim_users"

LOAD_WAREHOUSE_SQL = f"""WITH {DIM_USERS_SQL}, {DIM_CARD_DETAILS_SQL}, {DIM_STORE_DETAILS_SQL}, {DIM_PRODUCTS_SQL},
{DIM_DATE_TIMES_SQL}, {ORDERS_SQL},
c(table_name, rows_in, rows_out) AS (
  SELECT 'dim_users', (SELECT count(*) FROM legacy_users), (SELECT count(*) FROM dim_users)
  UNION ALL SELECT 'dim_card_details', (SELECT count(*) FROM card_details), (SELECT count(*) FROM dim_card_details)
  UNION ALL SELECT 'dim_store_details', (SELECT count(*) FROM store_details), (SELECT count(*) FROM dim_store_details)
  UNION ALL SELECT 'dim_products', (SELECT count(*) FROM products), (SELECT count(*) FROM dim_products)
  UNION ALL SELECT 'orders_table', (SELECT count(*) FROM orders_table), (SELECT count(*) FROM fact)
  UNION ALL SELECT 'dim_date_times', (SELECT count(*) FROM date_details), (SELECT count(*) FROM dim_date_times))
SELECT table_name, rows_in, rows_out, rows_in - rows_out AS rows_rejected FROM c"""

DUCKDB_SQL.update(
    {
        "load_users": LOAD_USERS_SQL,
        "load_card_details": LOAD_CARD_DETAILS_SQL,
        "load_store_details": LOAD_STORE_DETAILS_SQL,
        "load_products": LOAD_PRODUCTS_SQL,
        "load_orders": LOAD_ORDERS_SQL,
        "load_sale_times": LOAD_SALE_TIMES_SQL,
        "daily_sales": DAILY_SALES_SQL,
        "sales_by_hour": SALES_BY_HOUR_SQL,
        "sales_by_weekday": SALES_BY_WEEKDAY_SQL,
        "revenue_by_country_month": REVENUE_BY_COUNTRY_MONTH_SQL,
        "monthly_revenue_running_total": MONTHLY_REVENUE_RUNNING_TOTAL_SQL,
        "year_over_year_growth": YEAR_OVER_YEAR_GROWTH_SQL,
        "top_stores_per_month": TOP_STORES_PER_MONTH_SQL,
        "top_customers": TOP_CUSTOMERS_SQL,
        "average_basket_by_store_type": AVERAGE_BASKET_BY_STORE_TYPE_SQL,
        "removed_products_still_selling": REMOVED_PRODUCTS_STILL_SELLING_SQL,
        "revenue_per_staff_member": REVENUE_PER_STAFF_MEMBER_SQL,
        "store_opening_cohorts": STORE_OPENING_COHORTS_SQL,
        "user_join_cohorts": USER_JOIN_COHORTS_SQL,
        "customer_birth_decades": CUSTOMER_BIRTH_DECADES_SQL,
        "store_type_share": STORE_TYPE_SHARE_SQL,
        "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
        "conform_star": CONFORM_STAR_SQL,
        "category_levels": CATEGORY_LEVELS_SQL,
        "late_sale_times": LATE_SALE_TIMES_SQL,
        "redelivered_sale_times": REDELIVERED_SALE_TIMES_SQL,
        "unparseable_dates": UNPARSEABLE_DATES_SQL,
        "weight_notation_mix": WEIGHT_NOTATION_MIX_SQL,
        "dense_row_index": DENSE_ROW_INDEX_SQL,
        "drop_rows_by_id": DROP_ROWS_BY_ID_SQL,
        "patch_cells": PATCH_CELLS_SQL,
        "frequent_product_pairs": FREQUENT_PRODUCT_PAIRS_SQL,
        "wide_sales_table": WIDE_SALES_TABLE_SQL,
        "sink_table": SINK_TABLE_SQL,
        "load_warehouse": LOAD_WAREHOUSE_SQL,
    }
)

# Answer sizes of the nine business questions, in the order the report asks them.
_QUESTION_SQL = [
    ("stores_by_country", STORES_BY_COUNTRY_SQL),
    ("top_store_localities", TOP_STORE_LOCALITIES_SQL),
    ("top_sales_months", TOP_SALES_MONTHS_SQL),
    ("sales_by_channel", SALES_BY_CHANNEL_SQL),
    ("store_type_share", STORE_TYPE_SHARE_SQL),
    ("top_sales_year_months", TOP_SALES_YEAR_MONTHS_SQL),
    ("staff_by_country", STAFF_BY_COUNTRY_SQL),
    ("country_store_type_sales", COUNTRY_STORE_TYPE_SALES_SQL),
    ("sales_pace_by_year", SALES_PACE_BY_YEAR_SQL),
]
BUSINESS_QUESTIONS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS question, (SELECT count(*) FROM ({sql})) AS result_rows" for name, sql in _QUESTION_SQL
)


def _profile_sql() -> str:
    from starmart.schemas import RAW_SCHEMAS

    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                f"'{field.dataType.simpleString()}' AS data_type, count(\"{field.name}\") AS non_null, count(*) AS rows "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


PROFILE_TABLE_SQL = _profile_sql()

DUCKDB_SQL.update({"business_questions_report": BUSINESS_QUESTIONS_REPORT_SQL, "profile_table": PROFILE_TABLE_SQL})


_DIMENSIONS = f"{DIM_USERS_SQL}, {DIM_CARD_DETAILS_SQL}, {DIM_STORE_DETAILS_SQL}, {DIM_PRODUCTS_SQL}, {DIM_DATE_TIMES_SQL}, {ORDERS_SQL}"

STANDARDISE_PHONE_NUMBERS_SQL = f"""WITH {DIM_USERS_SQL},
parts AS (SELECT user_uuid, country_code, phone_number, nullif(regexp_extract(phone_number, '[xX]([0-9]+)$', 1), '') AS extension,
                 regexp_replace(phone_number, '[xX][0-9]+$', '') AS rest FROM dim_users),
numbers AS (SELECT *, CASE
    WHEN NOT regexp_full_match(rest, '[+]?[-0-9 .()]*') THEN NULL
    WHEN rest LIKE '+%' THEN nullif(regexp_replace(regexp_replace(substr(rest, 2), '[(]0[)]', ''), '[^0-9]', '', 'g'), '')
    WHEN rest LIKE '00%' THEN nullif(regexp_replace(regexp_replace(substr(rest, 3), '[(]0[)]', ''), '[^0-9]', '', 'g'), '')
    ELSE CASE country_code WHEN 'GB' THEN '44' WHEN 'DE' THEN '49' WHEN 'US' THEN '1' END
         || nullif(regexp_replace(regexp_replace(rest, '[^0-9]', '', 'g'), '^0', ''), '') END AS digits FROM parts)
SELECT user_uuid, phone_number, CASE WHEN length(digits) <= 15 THEN '+' || digits END AS standard_number, extension FROM numbers"""

CUSTOMER_RETENTION_SQL = f"""WITH {DIM_DATE_TIMES_SQL}, {ORDERS_SQL},
bought AS (SELECT DISTINCT user_uuid, CAST(year AS INTEGER) AS year FROM fact JOIN dim_date_times USING (date_uuid) WHERE user_uuid IS NOT NULL),
firsts AS (SELECT *, min(year) OVER (PARTITION BY user_uuid) AS first_year FROM bought),
cohorts AS (SELECT first_year, count(DISTINCT user_uuid) AS cohort_customers FROM firsts GROUP BY first_year)
SELECT first_year, year, cohort_customers, count(*) AS active_customers, count(*) / cohort_customers AS retained
FROM firsts JOIN cohorts USING (first_year) GROUP BY first_year, year, cohort_customers"""

SCORE_CUSTOMERS_SQL = f"""WITH {DIM_DATE_TIMES_SQL}, {DIM_PRODUCTS_SQL}, {ORDERS_SQL},
customers AS (
  SELECT user_uuid, max({_SALE_DATE}) AS last_sale, count(DISTINCT date_uuid) AS sales,
         CAST(sum(p.product_price * coalesce(f.product_quantity, 0)) AS DECIMAL(38,2)) AS total_sales
  FROM {_LINES} JOIN dim_date_times d USING (date_uuid) WHERE user_uuid IS NOT NULL GROUP BY user_uuid),
placed AS (SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_sale) - 1 AS a, rank() OVER (ORDER BY sales) - 1 AS b,
                  rank() OVER (ORDER BY total_sales) - 1 AS c FROM customers)
SELECT user_uuid, last_sale, sales, total_sales, CAST(1 + 5 * a // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * b // n AS INTEGER) AS frequency_score, CAST(1 + 5 * c // n AS INTEGER) AS spend_score FROM placed"""

_DATED = f"(SELECT f.*, {_SALE_DATE} AS sold FROM fact f JOIN dim_date_times d USING (date_uuid))"

IMPLAUSIBLE_SALES_SQL = f"""WITH {_DIMENSIONS}, dated AS {_DATED},
expiry AS (SELECT card_number, last_day(make_date(2000 + CAST(right(expiry_date, 2) AS INTEGER), CAST(left(expiry_date, 2) AS INTEGER), 1)) AS other
           FROM dim_card_details WHERE regexp_full_match(expiry_date, '(0[1-9]|1[0-2])/[0-9][0-9]'))
""" + "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, count({other}) AS checked_rows, coalesce(CAST(sum(CAST(sold {sign} {other} AS INTEGER)) AS BIGINT), 0) AS implausible_rows FROM dated JOIN {table} o USING ({key})"
    for rule, table, key, other, sign in [
        ("before_store_opened", "dim_store_details", "store_code", "o.opening_date", "<"),
        ("before_customer_joined", "dim_users", "user_uuid", "o.join_date", "<"),
        ("before_product_added", "dim_products", "product_code", "o.date_added", "<"),
        ("after_card_expired", "expiry", "card_number", "o.other", ">"),
    ]
)

_KEYS = {"dim_users": "user_uuid", "dim_card_details": "card_number", "dim_store_details": "store_code", "dim_products": "product_code", "dim_date_times": "date_uuid"}
_HELD = " AND ".join(f"({key} IS NULL OR {key} IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL))" for table, key in _KEYS.items())

ENFORCE_STAR_KEYS_SQL = f"""WITH {_DIMENSIONS}, counts AS (
""" + "\nUNION ALL\n".join(
    [f"SELECT '{table}' AS table_name, count(*) AS rows_in, count(DISTINCT {key}) AS rows_out FROM {table}" for table, key in _KEYS.items()]
    + [f"SELECT 'orders_table', count(*), count(*) FILTER ({_HELD}) FROM fact"]
) + "\n) SELECT *, rows_in - rows_out AS rows_quarantined FROM counts"

UNIFY_CUSTOMERS_SQL = f"""WITH RECURSIVE {DIM_USERS_SQL},
traits AS (
  SELECT DISTINCT user_uuid, 'e' || trim(email_address, ' ') AS trait FROM dim_users WHERE trim(email_address, ' ') <> ''
  UNION SELECT user_uuid, 'n' || trim(first_name, ' ') || chr(10) || trim(last_name, ' ') || chr(10) || date_of_birth
  FROM dim_users WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''),
links AS (SELECT DISTINCT a.user_uuid AS a, b.user_uuid AS b FROM traits a JOIN traits b USING (trait) WHERE a.user_uuid IS NOT NULL AND b.user_uuid IS NOT NULL),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS user_uuid, min(b) AS person_id, count(*) AS user_ids FROM reached GROUP BY a HAVING count(*) > 1"""

SALES_CUBE_SQL = f"""WITH {_DIMENSIONS}, lines AS (
  SELECT d.year, s.country_code, s.store_type, p.category, f.user_uuid, coalesce(f.product_quantity, 0) AS quantity, p.product_price
  FROM {_LINES} JOIN dim_store_details s USING (store_code) JOIN dim_date_times d USING (date_uuid))
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(country_code) = 0 THEN 'country_code' END,
                 CASE WHEN grouping(store_type) = 0 THEN 'store_type' END, CASE WHEN grouping(category) = 0 THEN 'category' END) AS level,
       year, country_code, store_type, category, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(round(sum(product_price * quantity), 2) AS DECIMAL(38,2)) AS total_sales, count(DISTINCT user_uuid) AS customers
FROM lines GROUP BY CUBE (year, country_code, store_type, category) HAVING count(*) > 0"""

_ARC = "pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)"

NEW_STORE_IMPACT_SQL = f"""WITH {_DIMENSIONS},
stores AS (SELECT DISTINCT store_code, opening_date, latitude, longitude FROM dim_store_details
           WHERE store_code IS NOT NULL AND opening_date IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
recorded AS (SELECT min({_SALE_DATE}) AS first_day, max({_SALE_DATE}) AS last_day FROM dim_date_times d),
pairs AS (SELECT DISTINCT a.*, b.store_code AS neighbour FROM stores a JOIN stores b
          ON a.store_code <> b.store_code AND b.opening_date <= a.opening_date - INTERVAL 1 YEAR AND 2 * 6371 * asin(sqrt({_ARC.format(a='a', b='b')})) <= 50, recorded
          WHERE a.opening_date - INTERVAL 1 YEAR >= first_day AND a.opening_date + INTERVAL 1 YEAR - INTERVAL 1 DAY <= last_day),
sold AS (SELECT f.store_code AS neighbour, {_SALE_DATE} AS day, p.product_price * coalesce(f.product_quantity, 0) AS sales FROM {_LINES} JOIN dim_date_times d USING (date_uuid))
SELECT store_code, opening_date, latitude, longitude, count(DISTINCT neighbour) AS neighbours,
       CAST(coalesce(sum(sales) FILTER (day < opening_date AND day >= opening_date - INTERVAL 1 YEAR), 0) AS DECIMAL(38,2)) AS sales_before,
       CAST(coalesce(sum(sales) FILTER (day >= opening_date AND day < opening_date + INTERVAL 1 YEAR), 0) AS DECIMAL(38,2)) AS sales_after
FROM pairs LEFT JOIN sold USING (neighbour) GROUP BY store_code, opening_date, latitude, longitude"""

_LISTED = [
    ("legacy_users", "country"), ("legacy_users", "country_code"), ("card_details", "card_provider"), ("store_details", "continent"), ("store_details", "store_type"),
    ("store_details", "country_code"), ("products", "category"), ("products", "removed"), ("date_details", "time_period"),
]

SUGGEST_CATEGORY_REPAIRS_SQL = "WITH levels AS (" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS rows FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
    for table, column in _LISTED
) + """),
pairs AS (SELECT a.*, b.value AS suggestion, b.rows AS frequency, levenshtein(a.value, b.value) AS distance
          FROM levels a JOIN levels b ON a.table_name = b.table_name AND a.column_name = b.column_name AND b.rows >= 10 * a.rows)
SELECT table_name, column_name, value, rows, suggestion, CAST(distance AS INTEGER) AS distance FROM pairs
WHERE distance <= 2 AND distance < least(length(value), length(suggestion))
QUALIFY row_number() OVER (PARTITION BY table_name, column_name, value ORDER BY distance, frequency DESC, suggestion) = 1"""

DUCKDB_SQL.update(
    {
        "sales_cube": SALES_CUBE_SQL,
        "new_store_impact": NEW_STORE_IMPACT_SQL,
        "suggest_category_repairs": SUGGEST_CATEGORY_REPAIRS_SQL,
        "standardise_phone_numbers": STANDARDISE_PHONE_NUMBERS_SQL,
        "customer_retention": CUSTOMER_RETENTION_SQL,
        "score_customers": SCORE_CUSTOMERS_SQL,
        "implausible_sales": IMPLAUSIBLE_SALES_SQL,
        "enforce_star_keys": ENFORCE_STAR_KEYS_SQL,
        "unify_customers": UNIFY_CUSTOMERS_SQL,
    }
)
