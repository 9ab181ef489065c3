"""Helpers for processing a table incrementally by date."""

from collections.abc import Callable, Collection
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfline.storage import files
from shelfline.storage.scratch import temporary_folder

# A small Parquet file is not splittable, so write multiple files per day to allow parallel reads.
_ROWS_PER_FILE = 50_000


def collect_distinct_dates(df: DataFrame, time_col: str) -> list[date]:
    """Return the sorted distinct dates in ``time_col``. Collects at most one row per calendar day."""
    return sorted(
        day for (day,) in df.select(col(time_col).cast("date")).distinct().collect()
    )


def partition_by_day(
    df: DataFrame, time_col: str
) -> Callable[[Collection[date]], DataFrame]:
    """Stage ``df`` in a temporary folder partitioned by date, and return a function that reads given days.

    The returned rows omit ``time_col``. The source is scanned once, and later reads use partition
    pruning regardless of the original row order.
    """
    spark = df.sparkSession
    staging_dir = temporary_folder(df.sparkSession, "days")
    dated_df = df.withColumn(time_col, col(time_col).cast("date"))
    dated_df.write.options(
        **files.NO_SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    ).parquet(staging_dir, partitionBy=time_col)
    staged_df = spark.read.schema(dated_df.schema).parquet(
        files.escape_glob(staging_dir)
    )
    return lambda days: staged_df.filter(col(time_col).isin(*days)).drop(time_col)


class DateIndex:
    """Index of the row count and id range for each date in ``time_col``.

    Spark can push filters down to Parquet row groups for an id, but not for a timestamp without time zone.
    If ids follow ingestion order, filtering on the id range skips the row groups of other days.
    """

    def __init__(self, df: DataFrame, time_col: str, row_id: str):
        self._day = col(time_col).cast("date")
        self._id = col(row_id)
        daily_stats = sorted(
            df.groupBy(self._day)
            .agg(count(lit(1)), F.min(row_id), F.max(row_id))
            .collect()
        )
        self.n_rows: dict[date, int] = {
            day: n_rows for day, n_rows, _, _ in daily_stats
        }
        self._ids = {day: (min_id, max_id) for day, _, min_id, max_id in daily_stats}

    def on(self, days: Collection[date]) -> Column:
        """Return a predicate matching rows on the given days."""
        id_ranges = [self._ids[day] for day in days if day in self._ids]
        if not id_ranges:
            return lit(False)
        min_ids, max_ids = zip(*id_ranges)
        return self._id.between(min(min_ids), max(max_ids)) & self._day.isin(*days)

    def unfinished(
        self, progress: dict[str, int], days_per_batch: int
    ) -> list[tuple[date, ...]]:
        """Return batches of days that are missing from ``progress`` or whose row count has changed."""
        pending_days = [
            day
            for day, n_rows in self.n_rows.items()
            if progress.get(str(day)) != n_rows
        ]
        return list(batched(pending_days, days_per_batch))

    def progress(self, days: Collection[date]) -> dict[str, int]:
        """Return the per-day row counts to checkpoint after processing ``days``."""
        return {str(day): self.n_rows[day] for day in days}
