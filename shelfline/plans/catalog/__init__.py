"""Jobs on decoded product records: exports, data quality checks, history and summaries."""

from shelfline.plans.catalog.changes import (
    catalog_nightly_changes,
    category_price_index,
    price_tier_moves,
    product_history,
    stockout_spells,
)
from shelfline.plans.catalog.exports import (
    catalog_child_tables,
    csv_sink_round_trip,
    flat_feed_export_job,
    harmonize_feed_dialects,
    incomplete_products_quarantine,
    nested_feed_export_job,
)
from shelfline.plans.catalog.quality import (
    category_merge_suggestions,
    category_spellings,
    feed_volume_drops,
    nightly_run_counts,
    price_outliers,
)
from shelfline.plans.catalog.sketches import (
    approx_distinct_products,
    approx_frequent_tags,
    approx_price_quantiles,
)
from shelfline.plans.catalog.stores import (
    catalog_star_load,
    catalog_upsert,
    late_night_rebuild,
)
from shelfline.plans.catalog.summaries import (
    catalog_cube,
    category_price_quartiles,
    cross_feed_price_comparison,
    top_rated_per_category,
)

__all__ = [
    "approx_distinct_products",
    "approx_frequent_tags",
    "approx_price_quantiles",
    "catalog_child_tables",
    "catalog_cube",
    "catalog_nightly_changes",
    "catalog_star_load",
    "catalog_upsert",
    "category_merge_suggestions",
    "category_price_index",
    "category_price_quartiles",
    "category_spellings",
    "cross_feed_price_comparison",
    "csv_sink_round_trip",
    "feed_volume_drops",
    "flat_feed_export_job",
    "harmonize_feed_dialects",
    "incomplete_products_quarantine",
    "late_night_rebuild",
    "nested_feed_export_job",
    "nightly_run_counts",
    "price_outliers",
    "price_tier_moves",
    "product_history",
    "stockout_spells",
    "top_rated_per_category",
]
