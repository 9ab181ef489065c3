"""Jobs that process a large stock sheet and the append-only stock table."""

from shelfline.plans.stock.loads import (
    clean_any_table,
    rerun_duplicate_cleanup,
    stock_load_with_quarantine,
    stock_upsert,
)
from shelfline.plans.stock.reports import (
    catalog_stock_reconciliation,
    stock_column_profile,
    stock_price_as_of,
    warehouse_stock_by_day,
)

__all__ = [
    "catalog_stock_reconciliation",
    "clean_any_table",
    "rerun_duplicate_cleanup",
    "stock_column_profile",
    "stock_load_with_quarantine",
    "stock_price_as_of",
    "stock_upsert",
    "warehouse_stock_by_day",
]
