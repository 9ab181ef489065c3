"""Partitioned tables with one row per key, where a merge rewrites only the affected partitions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from shelfline.storage.scratch import materialize
from shelfline.storage.store import Snapshot, Transaction

BUCKET = "bucket"

# Products in the same feed whose IDs differ only in these low-order bits share a bucket.
_LOCALITY_BITS = 12


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table in a store, partitioned by ``bucket``, that exposes one row per key to any reader.

    ``bucket_of`` derives a row's partition from its key and the store's bucket count. ``combine`` reduces
    the existing and incoming rows to at most one per key. Rows matching ``is_deleted`` move to
    ``<name>_deleted`` as tombstones, which are still included in later merges.
    """

    name: str
    bucket_of: Callable[[int], Column]
    combine: Callable[[DataFrame], DataFrame]
    is_deleted: Callable[[DataFrame], Column] | None = None

    def merge(self, transaction: Transaction, changes: DataFrame) -> None:
        tombstone_table = f"{self.name}_deleted"
        affected_buckets = []
        if self.name in transaction.tables:
            affected_buckets = self.buckets_of(transaction, changes)
            for name in {self.name, tombstone_table} & transaction.tables.keys():
                changes = changes.unionByName(
                    transaction.read(name, affected_buckets).drop(BUCKET),
                    allowMissingColumns=True,
                )
        merged = self.combine(changes).withColumn(BUCKET, self._bucket(transaction))
        if self.is_deleted:
            merged = materialize(merged)
            transaction.replace_partitions(
                tombstone_table,
                merged.filter(self.is_deleted(merged)),
                BUCKET,
                affected_buckets,
            )
            merged = merged.filter(~self.is_deleted(merged))
        transaction.replace_partitions(self.name, merged, BUCKET, affected_buckets)

    def buckets_of(self, snapshot: Snapshot, df: DataFrame) -> list[object]:
        return [
            bucket
            for (bucket,) in df.select(self._bucket(snapshot)).distinct().collect()
        ]

    def read(
        self, snapshot: Snapshot, buckets: list[object] | None = None
    ) -> DataFrame:
        return snapshot.read(self.name, buckets).drop(BUCKET)

    def _bucket(self, snapshot: Snapshot) -> Column:
        """Return the bucket expression. A store's bucket count is fixed on first use to the shuffle partition count."""
        shuffle_partitions = int(
            snapshot.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return self.bucket_of(
            snapshot.progress.setdefault("buckets", shuffle_partitions)
        )


def by_product(n_buckets: int) -> Column:
    """Bucket by feed and product ID range, so a small feed's batch affects one bucket and a large feed spans many."""
    return pmod(
        xxhash64("feed_id", shiftright("product_id", _LOCALITY_BITS)), lit(n_buckets)
    )


def bucket_by_day(timestamp_column: str) -> Callable[[int], Column]:
    """Bucket by date to avoid rewriting old rows. Each key must have a fixed timestamp."""
    return lambda _: col(timestamp_column).cast("date")
