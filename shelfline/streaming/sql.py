"""DuckDB reference queries for the expected output of the streaming jobs once all records have arrived."""

from shelfline.plans.sql import (
    CURRENT_PRODUCTS,
    FLAT_PRODUCTS,
    NESTED_PRODUCTS,
    STOCK,
    latest_records_sql,
    strip,
)

LIVE_PRODUCTS = f"""
SELECT feed_id, product_id, fetched_at, title, price, category, rating_rate, rating_count, price_tier, rating_label
FROM {latest_records_sql(NESTED_PRODUCTS)} WHERE complete"""

PRICE_DROPS = f"""
SELECT *, 1 - price / previous_price AS drop_share
FROM (
    SELECT *, lag(record_id) OVER product AS previous_record_id, lag(price) OVER product AS previous_price
    FROM (SELECT DISTINCT record_id, feed_id, product_id, fetched_at, price FROM {FLAT_PRODUCTS}
          WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0)
    WINDOW product AS (PARTITION BY feed_id, product_id ORDER BY fetched_at, record_id))
WHERE price < CAST(0.75 AS DOUBLE) * previous_price"""

HOURLY_METRICS = f"""
SELECT feed_id, CAST(date_trunc('hour', fetched_at) AS TIMESTAMP) AS hour_start, count(*) AS n_records,
       count(*) FILTER (NOT complete) AS n_incomplete,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 6 HOUR) AS n_late, max(landed_at) AS last_landed_at
FROM (SELECT DISTINCT record_id, feed_id, fetched_at, landed_at, complete FROM {FLAT_PRODUCTS}) GROUP BY ALL"""

ENRICHED_COUNTS = f"""
WITH offers AS (
    SELECT {strip('sku')} AS code, feed_id, product_id, category, price, price_tier FROM {CURRENT_PRODUCTS}
    WHERE complete AND code <> ''
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY price, feed_id, product_id) = 1)
SELECT row_id, sku, warehouse, quantity, feed_id, product_id, category, price, price_tier
FROM {STOCK} LEFT JOIN offers ON sku = code"""
