"""DuckDB reference queries that define the expected output of the catalog jobs."""

from shelfline.plans.sql import (
    ALL_PRODUCTS,
    CURRENT_PRODUCTS,
    FLAT_PRODUCTS,
    NESTED_PRODUCTS,
    NIGHTLY_PRODUCTS,
    INGESTION_TIME_LITERAL,
    latest_records_sql,
    strip,
)

CURATED_FLAT_RECORDS = f"""
SELECT record_id, feed_id, fetched_at, landed_at, product_id, title, price, description, category,
       rating_rate, rating_count, brand, dimensions.width AS dimensions_width,
       dimensions.height AS dimensions_height, dimensions.depth AS dimensions_depth,
       meta.barcode AS meta_barcode, meta.created_at AS meta_created_at, price_tier, rating_label,
       {INGESTION_TIME_LITERAL} AS ingestion_timestamp
FROM {FLAT_PRODUCTS} WHERE complete"""

CURATED_NESTED_RECORDS = f"""
SELECT row_number() OVER (ORDER BY record_id) AS position, record_id, feed_id, fetched_at, landed_at,
       product_id, title, price, description, category, rating_rate, rating_count, price_tier,
       rating_label, {INGESTION_TIME_LITERAL} AS ingestion_timestamp
FROM {NESTED_PRODUCTS} WHERE complete"""

HARMONIZED_RECORDS = f"""
SELECT dialect, record_id, feed_id, product_id, title, price, category, rating_rate, rating_count,
       price_tier, rating_label
FROM {ALL_PRODUCTS}"""

RECORDS_AFTER_CSV = """
SELECT record_id, nullif(title, '') AS title, nullif(description, '') AS description,
       nullif(category, '') AS category, CASE WHEN NOT isnan(price) THEN price END AS price, stock,
       len(tags) AS n_tags
FROM product_records"""

INCOMPLETE_RECORDS = f"""
SELECT DISTINCT dialect, record_id, feed_id, product_id, fetched_at, title,
       concat_ws(',', CASE WHEN price IS NULL THEN 'price' END, CASE WHEN category IS NULL THEN 'category' END,
                 CASE WHEN rating_rate IS NULL THEN 'rating_rate' END) AS missing
FROM {ALL_PRODUCTS} WHERE NOT complete"""

CHILD_ROWS = f"""
WITH products AS {CURRENT_PRODUCTS}
SELECT feed_id, product_id, 'tags' AS field, unnest(range(len(tags))) AS position, unnest(tags) AS text_value,
       CAST(NULL AS BIGINT) AS stars, CAST(NULL AS TIMESTAMP) AS posted_at
FROM products
UNION ALL
SELECT feed_id, product_id, 'images', unnest(range(len(images))), unnest(images), NULL, NULL FROM products
UNION ALL
SELECT feed_id, product_id, 'reviews', position, review.remark, review.stars, review.posted_at
FROM (SELECT feed_id, product_id, unnest(range(len(reviews))) AS position, unnest(reviews) AS review FROM products)"""

RUN_COUNTS = f"""
SELECT dialect, feed_id, night, count(*) AS rows_in, count(*) - count(DISTINCT record_id) AS n_redelivered,
       count(*) - count(price) AS no_price, count(*) - count(category) AS no_category,
       count(*) - count(rating_rate) AS no_rating, count(*) FILTER (complete) AS rows_out,
       count(*) FILTER (complete) / count(*) AS kept_share
FROM {ALL_PRODUCTS} GROUP BY ALL"""

CATEGORY_SPELLINGS = f"""
SELECT *, n_records / sum(n_records) OVER (PARTITION BY category) AS share,
       row_number() OVER (PARTITION BY category ORDER BY n_records DESC, spelling) = 1 AS is_main
FROM (
    SELECT spelling, category, count(DISTINCT (dialect, record_id)) AS n_records, count(DISTINCT feed_id) AS n_feeds
    FROM {ALL_PRODUCTS} WHERE spelling IS NOT NULL GROUP BY ALL)"""

VOLUME_DROPS = f"""
SELECT *, coalesce(n_products < baseline / 2, false) AS dropped
FROM (
    SELECT *, median(CAST(n_products AS DOUBLE))
                  OVER (PARTITION BY feed_id ORDER BY night ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline,
           night - lag(night) OVER (PARTITION BY feed_id ORDER BY night) - 1 AS nights_skipped
    FROM (SELECT feed_id, night, count(DISTINCT product_id) AS n_products FROM {FLAT_PRODUCTS} GROUP BY ALL))"""

SUSPECT_PRICES = f"""
WITH centred AS (
    SELECT feed_id, product_id, category, price, median(price) OVER (PARTITION BY category) AS median_price
    FROM {CURRENT_PRODUCTS} WHERE isfinite(price) AND category IS NOT NULL),
spread AS (SELECT *, median(abs(price - median_price)) OVER (PARTITION BY category) AS spread FROM centred)
SELECT *, CASE WHEN price <= 0 THEN 'not_positive' ELSE 'too_high' END AS reason
FROM spread WHERE price <= 0 OR (spread > 0 AND price - median_price > 20 * spread)"""

NIGHTLY_CHANGES = f"""
WITH kept AS (SELECT * FROM {NIGHTLY_PRODUCTS} WHERE complete),
pulls AS (
    SELECT feed_id, night, lag(night) OVER (PARTITION BY feed_id ORDER BY night) AS night_before
    FROM (SELECT DISTINCT feed_id, night FROM {FLAT_PRODUCTS})),
earlier AS (
    SELECT pulls.feed_id, pulls.night, product_id, price, category, rating_rate
    FROM pulls JOIN kept ON kept.feed_id = pulls.feed_id AND kept.night = pulls.night_before)
SELECT feed_id, night, product_id,
       CASE WHEN o.price IS NULL THEN 'added' WHEN n.price IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.price AS old_price, n.price AS new_price, o.category AS old_category, n.category AS new_category,
       o.rating_rate AS old_rating, n.rating_rate AS new_rating
FROM earlier o FULL JOIN kept n USING (feed_id, night, product_id)
WHERE o.price IS DISTINCT FROM n.price OR o.category <> n.category OR o.rating_rate <> n.rating_rate"""

PRODUCT_VERSIONS = f"""
WITH marked AS (
    SELECT *, row_number() OVER product AS place, count(*) OVER (PARTITION BY feed_id, product_id) AS n_rows,
           price IS DISTINCT FROM lag(price) OVER product OR category <> lag(category) OVER product
               OR rating_label <> lag(rating_label) OVER product AS starts
    FROM {NIGHTLY_PRODUCTS} WHERE complete WINDOW product AS (PARTITION BY feed_id, product_id ORDER BY night))
SELECT feed_id, product_id, row_number() OVER product AS version, night AS valid_from,
       lead(night) OVER product AS valid_to, price, category, rating_label,
       coalesce(lead(place) OVER product, n_rows + 1) - place AS n_nights
FROM marked WHERE starts WINDOW product AS (PARTITION BY feed_id, product_id ORDER BY night)"""

TIER_TRANSITIONS = f"""
SELECT *, n_steps / sum(n_steps) OVER (PARTITION BY category, from_tier) AS share
FROM (
    SELECT category, from_tier, price_tier AS to_tier, count(*) AS n_steps,
           count(DISTINCT (feed_id, product_id)) AS n_products
    FROM (SELECT *, lag(price_tier) OVER (PARTITION BY feed_id, product_id ORDER BY night) AS from_tier
          FROM {NIGHTLY_PRODUCTS} WHERE complete)
    WHERE from_tier IS NOT NULL GROUP BY ALL)"""

PRICE_INDEX = f"""
WITH kept AS (SELECT * FROM {NIGHTLY_PRODUCTS} WHERE category IS NOT NULL AND isfinite(price) AND price > 0),
links AS (
    SELECT later.category, later.night, count(*) AS n_pairs, exp(avg(ln(later.price / earlier.price))) AS link
    FROM kept later JOIN kept earlier
      ON later.feed_id = earlier.feed_id AND later.product_id = earlier.product_id AND later.night = earlier.night + 1
    GROUP BY ALL)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY night) AS price_index FROM links"""

STOCKOUT_SPELLS = f"""
WITH levels AS (
    SELECT feed_id, product_id, night, stock, lead(night) OVER product AS next_night,
           lead(stock) OVER product AS next_stock,
           row_number() OVER product
               - row_number() OVER (PARTITION BY feed_id, product_id, stock <= 0 ORDER BY night) AS spell
    FROM {NIGHTLY_PRODUCTS} WHERE stock IS NOT NULL WINDOW product AS (PARTITION BY feed_id, product_id ORDER BY night))
SELECT feed_id, product_id, min(night) AS first_night, max(night) AS last_night, count(*) AS n_nights,
       last(next_night ORDER BY night) AS restocked_on, last(next_stock ORDER BY night) AS restocked_to
FROM levels WHERE stock <= 0 GROUP BY feed_id, product_id, spell"""

CATALOG_TOTALS = f"""
SELECT category, price_tier, rating_label, count(*) AS n_products, count(DISTINCT feed_id) AS n_feeds,
       avg(price) AS avg_price, avg(rating_rate) AS avg_rating
FROM {latest_records_sql(ALL_PRODUCTS, "dialect, feed_id, product_id")} WHERE complete
GROUP BY CUBE (category, price_tier, rating_label) HAVING count(*) > 0"""

TOP_RATED = f"""
SELECT category, price_tier,
       row_number() OVER (PARTITION BY category, price_tier
                          ORDER BY rating_rate DESC, rating_count DESC NULLS LAST, feed_id, product_id) AS place,
       feed_id, product_id, title, price, rating_rate, rating_count
FROM {latest_records_sql(NESTED_PRODUCTS)} WHERE complete QUALIFY place <= 10"""

PRICE_QUARTILES = f"""
SELECT category, night, count(*) AS n_products, quantile_cont(price, 0.25) AS q1,
       quantile_cont(price, 0.5) AS median_price, quantile_cont(price, 0.75) AS q3,
       count(*) FILTER (price < 20) AS n_budget, count(*) FILTER (price BETWEEN 20 AND 100) AS n_mid_range,
       count(*) FILTER (price > 100) AS n_premium
FROM {NIGHTLY_PRODUCTS} WHERE complete AND isfinite(price) GROUP BY ALL"""

PRICES_BY_BARCODE = f"""
SELECT barcode, count(*) AS n_listings, count(DISTINCT feed_id) AS n_feeds, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price, first(feed_id ORDER BY price, feed_id) AS cheapest_feed_id,
       count(DISTINCT price_tier) AS n_tiers
FROM (SELECT *, {strip('meta.barcode')} AS barcode FROM {CURRENT_PRODUCTS})
WHERE isfinite(price) AND price > 0 AND NOT regexp_full_match(barcode, '0*')
GROUP BY barcode HAVING count(DISTINCT feed_id) > 1"""

MERGED_CATALOG = f"""
SELECT feed_id, product_id, title, price, category, rating_rate, rating_count, price_tier, rating_label,
       min(fetched_at) OVER (PARTITION BY feed_id, product_id) AS first_seen, fetched_at AS last_seen
FROM {FLAT_PRODUCTS} WHERE complete AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id, product_id ORDER BY fetched_at DESC, record_id DESC) = 1"""

REBUILT_NIGHTS = f"""
WITH records AS (SELECT *, landed_at >= TIMESTAMP '2025-03-10' AS is_arrival FROM {FLAT_PRODUCTS}),
earlier AS (SELECT * FROM records WHERE NOT is_arrival),
built AS (
    SELECT feed_id, night, count(*) AS n FROM {latest_records_sql("earlier", "feed_id, product_id, night")}
    WHERE complete GROUP BY ALL),
refreshed AS (SELECT feed_id, night, count(*) AS n FROM {NIGHTLY_PRODUCTS} WHERE complete GROUP BY ALL),
pulls AS (SELECT feed_id, night, count(DISTINCT record_id) FILTER (is_arrival) AS n_arrivals FROM records GROUP BY ALL)
SELECT feed_id, night, coalesce(built.n, 0) AS rows_before, coalesce(refreshed.n, 0) AS rows_after, n_arrivals,
       max(n_arrivals) OVER (PARTITION BY night) > 0 AS night_rewritten
FROM pulls LEFT JOIN built USING (feed_id, night) LEFT JOIN refreshed USING (feed_id, night)"""

# Star schema facts joined to their dimensions. Surrogate keys are omitted because their values are arbitrary.
STAR_FACTS = f"""
SELECT feed_id, product_id, night,
       first_value(title) OVER (PARTITION BY feed_id, product_id ORDER BY night DESC) AS title,
       category, price, rating_rate, rating_count, price_tier, rating_label
FROM {NIGHTLY_PRODUCTS} WHERE complete"""
