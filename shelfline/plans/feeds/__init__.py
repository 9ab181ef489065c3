"""Jobs that process product API responses: catalog exports and feed monitoring."""

from shelfline.plans.feeds.backfill import catalog_backfill_restart
from shelfline.plans.feeds.export import catalog_export_job, catalog_export_run_report
from shelfline.plans.feeds.records import feed_records_load

__all__ = [
    "catalog_backfill_restart",
    "catalog_export_job",
    "catalog_export_run_report",
    "feed_records_load",
]
