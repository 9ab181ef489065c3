"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The queries live next to the jobs, in modules named ``sql``, and read the landed tables as views.
They are only used by the tests, which compare each job's output with its reference query.
"""

from shelfline.functions.cells import MISSING_TOKENS
from shelfline.functions.text import WHITESPACE

INGESTION_TIME_LITERAL = "'2025-04-01T02:00:00+00:00'"

_WHITESPACE = " || ".join(f"chr({ord(char)})" for char in WHITESPACE)
_MISSING_TOKENS = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def strip(expr: str) -> str:
    return f"trim({expr}, {_WHITESPACE})"


def normalize_label_sql(expr: str) -> str:
    """Build SQL to trim and lowercase a label. DuckDB's ``lower`` needs special cases for dotted I and final sigma."""
    dotted_i_replaced = f"replace({strip(expr)}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_replaced}, '([\p{{Lu}}\p{{Ll}}])Σ([^\p{{Lu}}\p{{Ll}}]|$)', '\1ς\2', 'g'))"


def clean_cell_sql(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ({_MISSING_TOKENS}) THEN {strip(expr)} END"


def try_cast_sql(expr: str, cell_type: str) -> str:
    patterns = {
        "BIGINT": "[+-]?[0-9]+",
        "DOUBLE": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        "BOOLEAN": "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
    }
    return f"CASE WHEN regexp_full_match({expr}, '{patterns[cell_type]}') THEN TRY_CAST({expr} AS {cell_type}) END"


def price_tier_sql(price: str) -> str:
    return f"""CASE WHEN {price} < 20 THEN 'budget' WHEN {price} <= 100 THEN 'mid-range'
                    WHEN {price} > 100 THEN 'premium' END"""


def _products_sql(table: str, dialect: str, rate_expr: str, count_expr: str) -> str:
    return f"""(
        SELECT *, {price_tier_sql('price')} AS price_tier,
               CASE WHEN rating_rate < 3 THEN 'low' WHEN rating_rate < 4 THEN 'medium'
                    WHEN rating_rate >= 4 THEN 'high' END AS rating_label,
               price IS NOT NULL AND category IS NOT NULL AND rating_rate IS NOT NULL AS complete
        FROM (
            SELECT * EXCLUDE (id, price, category, rating), '{dialect}' AS dialect, id AS product_id,
                   CAST(fetched_at AS DATE) AS night, category AS spelling, {normalize_label_sql('category')} AS category,
                   CASE WHEN NOT isnan(price) THEN price END AS price,
                   CASE WHEN NOT isnan({rate_expr}) THEN {rate_expr} END AS rating_rate, {count_expr} AS rating_count
            FROM {table}))"""


def latest_records_sql(records: str, partition_by: str = "feed_id, product_id") -> str:
    return f"""(
        SELECT * FROM {records} WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY fetched_at DESC, record_id DESC) = 1)"""


# All records with catalog column names, derived labels, NaN converted to null and a completeness flag.
FLAT_PRODUCTS = _products_sql("product_records", "flat", "rating", "stock")
NESTED_PRODUCTS = _products_sql(
    "legacy_products", "nested", "rating.rate", "rating.count"
)
ALL_PRODUCTS = (
    f"(SELECT * FROM {FLAT_PRODUCTS} UNION ALL BY NAME SELECT * FROM {NESTED_PRODUCTS})"
)

CURRENT_PRODUCTS = latest_records_sql(FLAT_PRODUCTS)
NIGHTLY_PRODUCTS = latest_records_sql(FLAT_PRODUCTS, "feed_id, product_id, night")

# The cleaned and typed stock sheet, including the cleaned source text of each cast column.
STOCK = f"""(
    SELECT *, {try_cast_sql('price_text', 'DOUBLE')} AS unit_price, {try_cast_sql('quantity_text', 'BIGINT')} AS quantity,
           {try_cast_sql('in_stock_text', 'BOOLEAN')} AS in_stock
    FROM (
        SELECT row_id, received_at, {clean_cell_sql('sku')} AS sku, {clean_cell_sql('item_name')} AS item_name,
               {clean_cell_sql('warehouse')} AS warehouse, {clean_cell_sql('counted_on')} AS counted_on, {clean_cell_sql('notes')} AS notes,
               {clean_cell_sql('unit_price')} AS price_text, {clean_cell_sql('quantity')} AS quantity_text,
               {clean_cell_sql('in_stock')} AS in_stock_text
        FROM stock_rows))"""
