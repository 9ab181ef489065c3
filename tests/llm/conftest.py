import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shelfline.storage.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents, generate_text
from tests.support.tables import get_query_plan


@pytest.fixture(scope="session")
def as_table(spark, tmp_path_factory):
    """Return a factory for DataFrames backed by multiple Parquet files, like production input."""

    def create_table(
        rows: list[dict], schema: pa.Schema = DOCUMENT_SCHEMA, n_files: int = 3
    ) -> DataFrame:
        table_dir: Path = tmp_path_factory.mktemp("table")
        for part in range(n_files):
            pq.write_table(
                pa.Table.from_pylist(rows[part::n_files], schema),
                table_dir / f"part-{part}.parquet",
            )
        return spark.read.parquet(str(table_dir))

    return create_table


@pytest.fixture(scope="session")
def rows() -> list[dict]:
    """Return regular documents of varying length plus all edge-case documents."""
    rng = random.Random(1)
    regular_rows = [
        {
            "doc_id": 1000 + n,
            "text": generate_text(rng, int(rng.lognormvariate(4, 1)) + 1),
        }
        for n in range(150)
    ]
    return regular_rows + make_edge_case_documents()


@pytest.fixture(scope="session")
def docs(as_table, rows) -> DataFrame:
    return as_table(rows)


@pytest.fixture(scope="session")
def no_docs(as_table) -> DataFrame:
    return as_table([], n_files=1)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the query plans of the DataFrames a module materializes, which the final plan does not show."""

    def capture_plans(module) -> list[str]:
        plans = []
        monkeypatch.setattr(
            module,
            "materialize",
            lambda rows: plans.append(get_query_plan(rows)) or materialize(rows),
        )
        return plans

    return capture_plans
