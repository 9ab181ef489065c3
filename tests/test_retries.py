"""Tests for writes where every task fails midway once and is retried, simulating executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from shelfline.operators.joins import Dimension
from shelfline.sinks.targets import StoreTable
from shelfline.storage.store import Store
from tests.support.tables import collect_tuples

N_ROWS = 400


@pytest.fixture
def flaky(spark, settings):
    """Return a DataFrame whose tasks fail on their first attempt, after emitting all their rows."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planned loss of a task")

    return spark.range(N_ROWS, numPartitions=4).mapInArrow(fail_once, "id bigint")


def test_append_writes_and_counts_rows_exactly_once(spark, flaky, tmp_path):
    target = StoreTable(Store(spark, str(tmp_path)), "rows")
    assert target.append(flaky) == N_ROWS
    assert sorted(collect_tuples(target.read())) == [(n,) for n in range(N_ROWS)]


def test_dimension_counts_and_joins_rows_exactly_once(spark, flaky):
    dimension = Dimension(flaky.withColumn("label", lit("x")), ["id"])
    assert (
        dimension.n_rows == dimension.join_to(spark.range(2 * N_ROWS)).count() == N_ROWS
    )
