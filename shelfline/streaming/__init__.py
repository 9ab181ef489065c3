"""Streaming jobs that read landing tables as file streams and incrementally update stored tables."""

from shelfline.streaming.live import (
    stream_current_catalog,
    stream_ingest_metrics,
    stream_price_alerts,
    stream_run_completion,
)
from shelfline.streaming.loads import (
    stream_catalog_curation,
    stream_csv_load,
    stream_stock_enrichment,
)

__all__ = [
    "stream_catalog_curation",
    "stream_csv_load",
    "stream_current_catalog",
    "stream_ingest_metrics",
    "stream_price_alerts",
    "stream_run_completion",
    "stream_stock_enrichment",
]
