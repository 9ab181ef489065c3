"""Wide tables, vertically partitioned into column families that share a row key.

Feeds that use data as keys and sheets with malformed headers produce thousands of sparse columns, which
would add overhead to every row of a flat table. Instead, each field is stored as a typed Parquet column in
one family, grouped with co-occurring fields, and a row is written only to the families of its own fields::

    <root>/rows/...                        every row, with the columns of family 0
    <root>/rows_families/*/family=7/...    the key and the columns of family 7, for rows that have any of them
    <root>/rows_columns/...                each column's position, name, type and family

A narrow table has only the first family, so it is a plain Parquet table. Each column in that family adds
overhead to every row, so large tables that need additional families store their sparse columns in those.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sha2,
    struct,
    to_json,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from shelfline.functions.columns import exact_column, is_one_of, string_array_literal
from shelfline.operators.frames import write_with_counts
from shelfline.operators.joins import join_dimension
from shelfline.operators.ordered import with_row_number
from shelfline.sinks.many_tables import publish_tables, iter_row_groups
from shelfline.storage import files
from shelfline.storage.scratch import materialize, temporary_folder
from shelfline.storage.store import Snapshot, Transaction

FAMILY_WIDTH = 256

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
}
# Maximum number of rows that a task pivots or unpivots at a time.
_ROWS_PER_BATCH = 1 << 15
# Up to this cell count, a sparse first family is cheaper than the files of an additional family.
_SMALL_CELL_COUNT = 1 << 20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class WideTable:
    """A wide table in a store, with rows uniquely identified by the ``key`` columns.

    Input rows contain the string arrays ``fields`` and ``values``, plus the key and any passthrough
    columns. The ``columns`` DataFrame maps each ``field`` to a ``column_name`` and ``column_type``.
    Unmapped fields are dropped.
    """

    name: str
    key: Sequence[str]

    def append(
        self, transaction: Transaction, rows: DataFrame, columns: DataFrame
    ) -> None:
        """Append rows and add new columns to the schema. Existing columns keep their types; no files are rewritten."""
        passthrough_cols = [
            exact_column(name) for name in rows.drop("fields", "values").columns
        ]
        layout_usage = struct(
            (-count(lit(1))).alias("rarity"),
            F.min(struct(*self.key)).alias("first_row"),
        )
        layouts_df = materialize(
            rows.groupBy("fields").agg(layout_usage.alias("use"), _layout_hash())
        )
        fields_df = layouts_df.select(
            "layout", "use", posexplode("fields").alias("place", "field")
        )
        mapped_fields_df = materialize(
            join_dimension(
                fields_df,
                columns.select("field", "column_name", "column_type"),
                ["field"],
            )
        )
        catalog_df = self._with_new_columns(transaction, mapped_fields_df, layouts_df)

        column_mapping_df = join_dimension(
            mapped_fields_df.drop("column_type"), catalog_df, ["column_name"]
        )
        column_mapping_df, counts = write_with_counts(
            column_mapping_df, materialize, further=col("family") > 0
        )
        first_family = (
            catalog_df.where(col("family") == 0).orderBy("position").collect()
        )
        transaction.append(
            self.name,
            _build_first_family(
                rows, passthrough_cols, column_mapping_df, first_family
            ),
            add_columns=True,
        )
        if counts["further"]:
            transaction.add_folder(
                f"{self.name}_families",
                partial(self._write_further_families, rows, column_mapping_df),
            )

    def drop(self, transaction: Transaction) -> None:
        for name in (self.name, f"{self.name}_columns", f"{self.name}_families"):
            transaction.tables.pop(name, None)

    def columns(self, snapshot: Snapshot) -> DataFrame:
        """Return each column's 1-based ``position``, ``column_name``, ``column_type`` and ``family``."""
        return snapshot.read(f"{self.name}_columns")

    def read(self, snapshot: Snapshot, names: Sequence[str]) -> DataFrame:
        """Read the key and the requested columns for all rows, scanning and joining only the required families."""
        base_df = snapshot.read(self.name)
        fields_by_family = defaultdict(list)
        requested_columns_df = self.columns(snapshot).where(
            is_one_of(col("column_name"), names) & (col("family") > 0)
        )
        for column in requested_columns_df.collect():
            column_type = from_arrow_type(_ARROW_TYPES[column.column_type])
            fields_by_family[column.family].append(
                StructField(column.column_name, column_type)
            )

        def join_family(df: DataFrame, family: int) -> DataFrame:
            schema = StructType(
                [*base_df.select(*self.key).schema, *fields_by_family[family]]
            )
            family_glob = files.join(
                files.escape_glob(snapshot.root),
                f"{self.name}_families",
                "*",
                f"family={family}",
            )
            family_df = snapshot.spark.read.schema(schema).parquet(
                family_glob, recursiveFileLookup=True
            )
            return df.join(family_df, list(self.key), "left")

        return reduce(join_family, fields_by_family, base_df).select(
            *self.key, *map(exact_column, names)
        )

    def cells(self, snapshot: Snapshot) -> DataFrame:
        """Unpivot the table to one row per non-null value, with the key, ``column_name`` and ``<type>_value``.

        Only the first family's column names are collected to the driver, and no joins are needed: each file in
        an additional family is unpivoted by the task that reads it, using the file's own schema.
        """
        base_df = snapshot.read(self.name)
        first_family = self.columns(snapshot).where(col("family") == 0).collect()

        def unpivot_by_type(column_type: str) -> DataFrame:
            names = [
                column.column_name
                for column in first_family
                if column.column_type == column_type
            ]
            values = array(*map(exact_column, names)).cast(f"array<{column_type}>")
            pairs = arrays_zip(
                string_array_literal(names).alias("column_name"),
                values.alias(f"{column_type}_value"),
            )
            return base_df.select(*self.key, inline(pairs)).where(
                col(f"{column_type}_value").isNotNull()
            )

        cells_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            map(unpivot_by_type, _ARROW_TYPES),
        )
        if f"{self.name}_families" not in snapshot.tables:
            return cells_df
        family_glob = files.join(
            files.escape_glob(snapshot.root), f"{self.name}_families", "*", "family=*"
        )
        paths_df = snapshot.spark.read.load(
            family_glob, "binaryFile", recursiveFileLookup=True
        ).select("path")
        return cells_df.union(
            paths_df.mapInArrow(
                partial(_unpivot_files, list(self.key)), cells_df.schema
            )
        )

    def _with_new_columns(
        self,
        transaction: Transaction,
        mapped_fields_df: DataFrame,
        layouts_df: DataFrame,
    ) -> DataFrame:
        """Append new columns to the column catalog, grouped by the most frequent layout that contains each."""
        catalog_table = f"{self.name}_columns"
        n_existing = 0
        first_family_width = 0
        new_columns_df = mapped_fields_df.groupBy("column_name", "column_type").agg(
            F.min(struct("use", "place")).alias("home"), _n_rows()
        )
        if catalog_table in transaction.tables:
            existing_df = transaction.read(catalog_table)
            n_existing, first_family_width = existing_df.agg(
                count("family"), count_if(col("family") == 0)
            ).first()
            new_columns_df = new_columns_df.join(existing_df, "column_name", "anti")
        numbered_df = with_row_number(new_columns_df, ["home"], "rank").withColumn(
            "position", col("rank") + n_existing
        )
        if first_family_width == n_existing:
            first_family_width = _width_of_first_family(
                numbered_df, layouts_df, n_existing
            )
        family = greatest(
            ceil((col("position") - first_family_width) / FAMILY_WIDTH), lit(0)
        )
        transaction.append(
            catalog_table,
            numbered_df.select(
                "position", "column_name", "column_type", family.alias("family")
            ),
        )
        return transaction.read(catalog_table)

    def _write_further_families(
        self, rows: DataFrame, column_mapping_df: DataFrame, folder: str
    ) -> None:
        """Write all additional families in one job using Arrow, as Spark's writer supports only one schema per job."""
        family_mappings = collect_list(
            struct("column_name", "column_type", "place")
        ).alias("slots")
        layout_lookup_df = (
            column_mapping_df.where(col("family") > 0)
            .groupBy("layout", "family")
            .agg(family_mappings)
        )
        layout_lookup_df = layout_lookup_df.groupBy("layout").agg(
            collect_list(struct("family", "slots")).alias("plans")
        )

        def build_family_cells(plan: Column) -> Column:
            cells = transform(
                plan["slots"],
                lambda mapping: mapping.withField(
                    "value", get("values", mapping["place"])
                ),
            )
            return struct(plan["family"].alias("family"), cells.alias("cells"))

        joined_df = join_dimension(
            rows.select(*self.key, _layout_hash(), "values"),
            layout_lookup_df,
            ["layout"],
        )
        cells_df = joined_df.select(
            *self.key, inline(transform("plans", build_family_cells))
        )
        staging = files.qualify_uri(
            rows.sparkSession, temporary_folder(rows.sparkSession, "families")
        )
        partitioned_df = cells_df.hint("rebalance", "family").sortWithinPartitions(
            "family"
        )
        manifest_df = partitioned_df.mapInArrow(
            partial(_write_families, staging), "table string, file string"
        )
        publish_tables(materialize(manifest_df), staging, folder)


def _layout_hash() -> Column:
    return sha2(to_json("fields"), 256).alias("layout")


def _n_rows() -> Column:
    return (-F.sum("use.rarity")).alias("n_rows")


def _width_of_first_family(
    new: DataFrame, layouts_df: DataFrame, n_existing: int
) -> int:
    """Return the number of columns allowed in the first family.

    If a large table's columns do not all fit, the family ends at the last column that is present in
    at least one in ``FAMILY_WIDTH`` rows.
    """
    row_counts = dict(
        new.where(col("position") <= FAMILY_WIDTH + 1)
        .select("position", "n_rows")
        .collect()
    )
    if row_counts.pop(FAMILY_WIDTH + 1, None) is None:
        return FAMILY_WIDTH
    (total_rows,) = layouts_df.agg(_n_rows()).first()
    if total_rows * FAMILY_WIDTH <= _SMALL_CELL_COUNT:
        return FAMILY_WIDTH
    return max(
        [
            1,
            n_existing,
            *[
                position
                for position, n_rows in row_counts.items()
                if n_rows * FAMILY_WIDTH >= total_rows
            ],
        ]
    )


def _build_first_family(
    rows: DataFrame,
    passthrough_cols: list[Column],
    column_mapping_df: DataFrame,
    columns: list[Row],
) -> DataFrame:
    """Project the first family. Indices are resolved once per layout, so each row needs one array access per column."""
    index_by_position = map_from_entries(
        collect_list(struct("position", "place"))
    ).alias("by_position")
    value_indices = transform(
        sequence(lit(1), lit(len(columns))),
        lambda position: col("by_position")[position],
    )
    layout_lookup_df = (
        column_mapping_df.where(col("family") == 0)
        .groupBy("layout")
        .agg(index_by_position)
    )
    layout_lookup_df = layout_lookup_df.select("layout", value_indices.alias("places"))
    value_cols = [
        get("values", col("places")[i])
        .cast(column.column_type)
        .alias(column.column_name)
        for i, column in enumerate(columns)
    ]
    return join_dimension(
        rows.select(*passthrough_cols, _layout_hash(), "values"),
        layout_lookup_df,
        ["layout"],
        "left",
    ).select(*passthrough_cols, *value_cols)


def _write_families(staging: str, batches: Batches) -> Batches:
    """Stage each family's files with only the columns present in their rows. File names are unique per task attempt."""
    filesystem, path = files.arrow_filesystem(staging)
    filesystem.create_dir(path)
    split_batches = (
        batch.filter(pc.equal(batch["family"], family_id))
        for batch in batches
        for family_id in batch["family"].unique()
    )
    for family, family_batches in groupby(
        split_batches, lambda batch: batch["family"][0].as_py()
    ):
        for rows in iter_row_groups(family_batches):
            cells = pa.Table.from_struct_array(pc.list_flatten(rows["cells"]))
            columns = cells.group_by(
                ["column_name", "column_type"], use_threads=False
            ).aggregate([])
            chunks = (
                _pivot_cells(rows.slice(offset, _ROWS_PER_BATCH), columns)
                for offset in range(0, len(rows), _ROWS_PER_BATCH)
            )
            file_name = f"part-{uuid.uuid4().hex}.parquet"
            first_chunk = next(chunks)
            with pq.ParquetWriter(
                f"{path}/{file_name}", first_chunk.schema, filesystem
            ) as writer:
                for chunk in chain([first_chunk], chunks):
                    writer.write_table(chunk)
            yield pa.record_batch({"table": [f"family={family}"], "file": [file_name]})


def _unpivot_files(key: list[str], batches: Batches) -> Batches:
    def unpivot_column(rows: pa.RecordBatch, name: str) -> pa.RecordBatch:
        non_null_rows = rows.select([*key, name]).filter(rows[name].is_valid())
        values = {
            f"{column_type}_value": (
                non_null_rows[name]
                if non_null_rows[name].type == arrow_type
                else pa.nulls(len(non_null_rows), arrow_type)
            )
            for column_type, arrow_type in _ARROW_TYPES.items()
        }
        keys = {key_name: non_null_rows[key_name] for key_name in key}
        return pa.record_batch(
            {**keys, "column_name": pa.repeat(name, len(non_null_rows)), **values}
        )

    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        filesystem, path = files.arrow_filesystem(uri)
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            for rows in parquet_file.iter_batches(_ROWS_PER_BATCH):
                yield pa.concat_batches(
                    [
                        unpivot_column(rows, name)
                        for name in rows.column_names[len(key) :]
                    ]
                )


def _pivot_cells(rows: pa.Table, columns: pa.Table) -> pa.Table:
    """Pivot each row's cells into typed columns, keeping the key columns."""
    cell_lists = rows["cells"].combine_chunks()
    key_table = rows.drop_columns(["family", "cells"])
    cells = cell_lists.flatten()
    cell_indices = np.full((len(columns), len(rows)), -1, np.int32)
    column_indices = pc.index_in(
        cells.field("column_name"), columns["column_name"]
    ).to_numpy()
    cell_indices[column_indices, cell_lists.value_parent_indices().to_numpy()] = (
        np.arange(len(cells))
    )
    values = [
        _take_and_cast(cells.field("value"), indices, _ARROW_TYPES[column_type])
        for indices, column_type in zip(
            cell_indices, columns["column_type"].to_pylist()
        )
    ]
    return pa.table(
        [*key_table.columns, *values],
        [*key_table.column_names, *columns["column_name"].to_pylist()],
    )


def _take_and_cast(
    texts: pa.Array, places: np.ndarray, column_type: pa.DataType
) -> pa.Array:
    """Take ``texts`` at the indices in ``places``, with null for negative ones. Only selected values are copied and cast."""
    is_present = places >= 0
    typed_values = texts.take(places[is_present]).cast(column_type)
    return pc.replace_with_mask(
        pa.nulls(len(places), column_type), pa.array(is_present), typed_values
    )
