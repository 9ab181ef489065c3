"""Jobs that load, validate and repair uploaded CSV sheets."""

from shelfline.plans.sheets.blocks import large_multiline_csv_load
from shelfline.plans.sheets.by_config import csv_load_by_config, csv_load_preflight
from shelfline.plans.sheets.evolving import csv_load_evolving_schema
from shelfline.plans.sheets.inspection import (
    csv_header_drift,
    csv_object_quarantine,
    csv_resent_uploads,
    csv_scan_cells,
    csv_type_inference,
    normalize_column_names,
)
from shelfline.plans.sheets.load import csv_load_job, csv_load_restart
from shelfline.plans.sheets.mapping import unknown_header_mapping
from shelfline.plans.sheets.recovery import csv_load_recovered
from shelfline.plans.sheets.repair import malformed_csv_repair

__all__ = [
    "csv_header_drift",
    "csv_load_by_config",
    "csv_load_evolving_schema",
    "csv_load_job",
    "csv_load_preflight",
    "csv_load_recovered",
    "csv_load_restart",
    "csv_object_quarantine",
    "csv_resent_uploads",
    "csv_scan_cells",
    "csv_type_inference",
    "large_multiline_csv_load",
    "malformed_csv_repair",
    "normalize_column_names",
    "unknown_header_mapping",
]
