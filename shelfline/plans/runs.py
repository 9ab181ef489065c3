"""Shared job utilities: the logger, default ingestion time and run report."""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

log = logging.getLogger("shelfline")

# Entry points default to a fixed ingestion timestamp so that reruns produce identical rows.
DEFAULT_INGESTION_TIME = datetime(2025, 4, 1, 2, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class RunReport:
    """Summary of a job run. ``refused`` counts rejected inputs, either whole sheets or rows."""

    rows_in: int
    rows_out: int
    columns: list[str]
    destination: str
    refused: int = 0

    def logged(self) -> "RunReport":
        log.info("%s", self)
        return self
