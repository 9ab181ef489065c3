"""DuckDB reference queries that define the expected output of the stock jobs."""

from shelfline.plans.sql import (
    CURRENT_PRODUCTS,
    FLAT_PRODUCTS,
    INGESTION_TIME_LITERAL,
    STOCK,
    clean_cell_sql,
    strip,
    try_cast_sql,
)
from shelfline.sources.sheets import STOCK_COLUMNS

CLEANED_ROWS = f"""
SELECT row_id, received_at, {", ".join(f"{strip(name)} AS {name}" for name in STOCK_COLUMNS)},
       '2025-04-01T02:00:00.250000+00:00' AS ingestion_timestamp
FROM stock_rows"""

VALIDATED_ROWS = f"""
SELECT row_id, {", ".join(STOCK_COLUMNS)},
       nullif(concat_ws(',',
           CASE WHEN price_text IS NOT NULL AND unit_price IS NULL THEN 'unit_price' END,
           CASE WHEN quantity_text IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
           CASE WHEN in_stock_text IS NOT NULL AND in_stock IS NULL THEN 'in_stock' END), '') AS rejected_for,
       {INGESTION_TIME_LITERAL} AS ingestion_timestamp
FROM {STOCK}"""

COLUMN_PROFILE = " UNION ALL ".join(f"""(
    WITH cells AS (SELECT {name} AS raw, {clean_cell_sql(name)} AS text FROM stock_rows),
    top AS (SELECT text, count(*) AS n FROM cells WHERE text IS NOT NULL GROUP BY text ORDER BY n DESC, text LIMIT 1)
    SELECT '{name}' AS column_name, count(*) - count(text) AS n_missing, count(*) FILTER (raw <> text) AS n_padded,
           count({try_cast_sql('text', 'BIGINT')}) AS n_bigint, count({try_cast_sql('text', 'DOUBLE')}) AS n_double,
           count({try_cast_sql('text', 'BOOLEAN')}) AS n_boolean, count(DISTINCT text) AS n_distinct,
           max(length(text)) AS max_length, (SELECT text FROM top) AS top_value,
           coalesce((SELECT n FROM top), 0) AS top_count
    FROM cells)""" for name in STOCK_COLUMNS)

MERGED_LEVELS = f"""
WITH stored AS (
    SELECT * FROM (SELECT * REPLACE (CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price)
                   FROM loaded_stock)
    WHERE sku IS NOT NULL AND warehouse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, warehouse
        ORDER BY ingestion_timestamp DESC, quantity DESC NULLS LAST, unit_price DESC NULLS LAST) = 1),
batch AS (
    SELECT * FROM {STOCK} WHERE sku IS NOT NULL AND warehouse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, warehouse ORDER BY received_at DESC, row_id DESC) = 1)
SELECT sku, warehouse, batch.quantity, batch.unit_price, {INGESTION_TIME_LITERAL} AS ingestion_timestamp,
       CASE WHEN stored.ingestion_timestamp IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM batch LEFT JOIN stored USING (sku, warehouse)
UNION ALL
SELECT sku, warehouse, quantity, unit_price, ingestion_timestamp, 'kept'
FROM stored ANTI JOIN batch USING (sku, warehouse)"""

DUPLICATE_LOADS = f"""
WITH loads AS (
    SELECT ingestion_timestamp, count(*) AS n_rows, list_sort(list(struct_pack({", ".join(STOCK_COLUMNS)}))) AS content
    FROM loaded_stock GROUP BY ALL),
compared AS (
    SELECT ingestion_timestamp, n_rows, min(ingestion_timestamp) OVER (PARTITION BY content) AS original_load
    FROM loads)
SELECT *, original_load <> ingestion_timestamp AS is_rerun,
       CASE WHEN original_load = ingestion_timestamp THEN n_rows ELSE 0 END AS rows_kept
FROM compared"""

VALUED_COUNTS = f"""
WITH sightings AS (
    SELECT {strip('sku')} AS code, fetched_at, record_id, price FROM {FLAT_PRODUCTS} WHERE isfinite(price) AND code <> ''
    QUALIFY row_number() OVER (PARTITION BY code, fetched_at ORDER BY record_id DESC) = 1)
SELECT row_id, sku, quantity, record_id, fetched_at AS priced_at, price, quantity * price AS stock_value
FROM {STOCK} counts
ASOF LEFT JOIN sightings ON counts.sku = sightings.code AND counts.received_at >= sightings.fetched_at"""

LISTING_STOCK_RECONCILIATION = f"""
WITH listed AS (
    SELECT {strip('sku')} AS sku, count(*) AS n_listings, count(*) FILTER (stock > 0) AS n_offered
    FROM {CURRENT_PRODUCTS} GROUP BY 1),
counted AS (
    SELECT sku, count(*) AS n_warehouses, count(*) FILTER (quantity > 0) AS n_holding
    FROM (SELECT * FROM {STOCK} WHERE warehouse IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY sku, warehouse ORDER BY received_at DESC, row_id DESC) = 1)
    GROUP BY sku),
skus AS (
    SELECT sku, coalesce(n_listings, 0) AS n_listings, coalesce(n_offered, 0) AS n_offered,
           coalesce(n_warehouses, 0) AS n_warehouses, coalesce(n_holding, 0) AS n_holding
    FROM listed FULL JOIN counted USING (sku))
SELECT *, CASE WHEN n_listings = 0 THEN 'not_listed' WHEN n_warehouses = 0 THEN 'not_counted'
               WHEN n_offered > 0 AND n_holding = 0 THEN 'offered_without_stock'
               WHEN n_holding > 0 AND n_offered = 0 THEN 'held_not_offered' ELSE 'agreed' END AS status
FROM skus WHERE sku <> ''"""

DAILY_HOLDINGS = f"""
WITH used AS (
    SELECT *, received_at::DATE AS counted, coalesce(isfinite(unit_price) AND unit_price > 0, false) AS priced
    FROM {STOCK} WHERE quantity IS NOT NULL AND sku <> '' AND warehouse <> ''),
days AS (SELECT unnest(generate_series(min(counted), max(counted), INTERVAL 1 DAY))::DATE AS day FROM used),
holdings AS (
    SELECT * FROM used JOIN days ON counted <= day
    QUALIFY row_number() OVER (PARTITION BY warehouse, sku, day ORDER BY received_at DESC, row_id DESC) = 1)
SELECT warehouse, day, count(*) AS n_skus, count(*) FILTER (counted = day) AS n_counted,
       count(*) FILTER (quantity <= 0) AS n_out, coalesce(sum(quantity::DOUBLE) FILTER (quantity > 0), 0) AS units,
       coalesce(sum(quantity * unit_price) FILTER (quantity > 0 AND priced), 0) AS stock_value,
       count(*) FILTER (quantity > 0 AND NOT priced) AS n_unpriced
FROM holdings GROUP BY warehouse, day"""
