"""Expected results for jobs with exact output, defined by a reference SQL query or brute-force implementation."""

from shelfline import streaming
from shelfline.plans import catalog, stock
from shelfline.plans.catalog import sql as catalog_sql
from shelfline.plans.stock import sql as stock_sql
from shelfline.streaming import sql as streaming_sql

SQL_BY_JOB = {
    catalog.flat_feed_export_job: catalog_sql.CURATED_FLAT_RECORDS,
    catalog.nested_feed_export_job: catalog_sql.CURATED_NESTED_RECORDS,
    catalog.harmonize_feed_dialects: catalog_sql.HARMONIZED_RECORDS,
    catalog.csv_sink_round_trip: catalog_sql.RECORDS_AFTER_CSV,
    catalog.incomplete_products_quarantine: catalog_sql.INCOMPLETE_RECORDS,
    catalog.catalog_child_tables: catalog_sql.CHILD_ROWS,
    catalog.nightly_run_counts: catalog_sql.RUN_COUNTS,
    catalog.category_spellings: catalog_sql.CATEGORY_SPELLINGS,
    catalog.feed_volume_drops: catalog_sql.VOLUME_DROPS,
    catalog.price_outliers: catalog_sql.SUSPECT_PRICES,
    catalog.catalog_nightly_changes: catalog_sql.NIGHTLY_CHANGES,
    catalog.product_history: catalog_sql.PRODUCT_VERSIONS,
    catalog.price_tier_moves: catalog_sql.TIER_TRANSITIONS,
    catalog.category_price_index: catalog_sql.PRICE_INDEX,
    catalog.stockout_spells: catalog_sql.STOCKOUT_SPELLS,
    catalog.catalog_cube: catalog_sql.CATALOG_TOTALS,
    catalog.top_rated_per_category: catalog_sql.TOP_RATED,
    catalog.category_price_quartiles: catalog_sql.PRICE_QUARTILES,
    catalog.cross_feed_price_comparison: catalog_sql.PRICES_BY_BARCODE,
    catalog.catalog_upsert: catalog_sql.MERGED_CATALOG,
    catalog.late_night_rebuild: catalog_sql.REBUILT_NIGHTS,
    stock.clean_any_table: stock_sql.CLEANED_ROWS,
    stock.stock_load_with_quarantine: stock_sql.VALIDATED_ROWS,
    stock.stock_column_profile: stock_sql.COLUMN_PROFILE,
    stock.stock_upsert: stock_sql.MERGED_LEVELS,
    stock.rerun_duplicate_cleanup: stock_sql.DUPLICATE_LOADS,
    stock.stock_price_as_of: stock_sql.VALUED_COUNTS,
    stock.catalog_stock_reconciliation: stock_sql.LISTING_STOCK_RECONCILIATION,
    stock.warehouse_stock_by_day: stock_sql.DAILY_HOLDINGS,
    streaming.stream_current_catalog: streaming_sql.LIVE_PRODUCTS,
    streaming.stream_price_alerts: streaming_sql.PRICE_DROPS,
    streaming.stream_ingest_metrics: streaming_sql.HOURLY_METRICS,
    streaming.stream_stock_enrichment: streaming_sql.ENRICHED_COUNTS,
}
