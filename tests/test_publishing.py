"""Tests for concatenating part files into large named files and replacing a published directory."""

import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from shelfline.storage import files
from tests.support.tables import read_csv_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_ROWS = 3_000


def fail_if_called(_):
    raise AssertionError("this way of joining parts was not to be used")


def read_published_values(output_dir: Path) -> list[int]:
    return sorted(
        int(cell)
        for path in output_dir.rglob("*.csv")
        for (cell,) in read_csv_text(path)[1:]
    )


def test_tasks_use_session_s3_config(spark):
    # The credentials and endpoint are fake, and no connection is made.
    session = spark.newSession()
    s3_config = {"access.key": "id", "secret.key": "word", "endpoint.region": "far"}
    s3_config |= {
        "endpoint": "https://store.invalid",
        "bucket.bi.endpoint.region": "near",
        "bucket.x.access.key": "other",
    }
    for name, value in s3_config.items():
        session.conf.set(f"spark.hadoop.fs.s3a.{name}", value)

    def read_task_s3_config(_):
        filesystem, path = files.arrow_filesystem("s3a://bi/a b.csv")
        yield pa.record_batch(
            {"found": [filesystem.region, path, *files.s3_options("bi").values()]}
        )

    actual = [
        value
        for (value,) in session.range(1, numPartitions=1)
        .mapInArrow(read_task_s3_config, "found string")
        .collect()
    ]
    assert actual == [
        "near",
        "bi/a b.csv",
        "id",
        "word",
        "https://store.invalid",
        "near",
    ]
