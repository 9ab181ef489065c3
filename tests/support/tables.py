"""Test helpers for reading landing tables and comparing job output with expected rows."""

import csv
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

Row = dict[str, object]


class Tables:
    def __init__(self, folder: Path, names: Iterable[str]):
        self.folder, self.names = folder, list(names)

    @classmethod
    def extended(
        cls, source_dir: Path, extra_rows: Mapping[str, list[Row]], output_dir: Path
    ) -> "Tables":
        for name, rows in extra_rows.items():
            table = pq.read_table(source_dir / f"{name}.parquet")
            combined = pa.concat_tables(
                [table, pa.Table.from_pylist(rows, table.schema)]
            )
            pq.write_table(combined, output_dir / f"{name}.parquet")
        return cls(output_dir, extra_rows)

    def replaced(
        self, rows_by_table: Mapping[str, list[Row]], output_dir: Path
    ) -> "Tables":
        """Write the given rows to ``output_dir`` using the existing schemas and return the new tables."""
        output_dir.mkdir(exist_ok=True)
        for name, rows in rows_by_table.items():
            pq.write_table(
                pa.Table.from_pylist(rows, self.arrow(name).schema),
                output_dir / f"{name}.parquet",
            )
        return Tables(output_dir, rows_by_table)

    @property
    def path(self) -> str:
        return str(self.folder)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def rows(self, name: str) -> list[Row]:
        return self.arrow(name).to_pylist()

    def sql(self, statement: str) -> list[Row]:
        with duckdb.connect() as connection:
            for name in self.names:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{self.folder / name}.parquet'"
                )
            result = connection.sql(statement)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[Row]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def read_csv_text(path: Path) -> list[list[str]]:
    """Read a CSV file with the standard library parser in strict mode."""
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file, strict=True))


def read_raw_parquet_rows(*path_parts: object) -> list[Row]:
    """Read the rows of every Parquet file under a directory, regardless of commit status."""
    paths = Path(*map(str, path_parts)).rglob("*.parquet")
    return [row for path in paths for row in pq.ParquetFile(path).read().to_pylist()]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_same_rows(
    actual: DataFrame | Sequence[Row], expected: Sequence[Row]
) -> None:
    """Assert that rows and column order match, ignoring row order and comparing doubles with a tolerance."""
    actual_rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    if actual_rows and expected:
        assert list(actual_rows[0]) == list(expected[0])
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected)


def _row_sort_key(row: Row) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
