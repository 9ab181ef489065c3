"""Tests for detecting invalid UTF-8, using synthetic, deliberately corrupted files."""

import logging
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from shelfline.functions.text import find_invalid_utf8_offset
from shelfline.sources.csv_file import UnreadableCsvError, read_csv
from tests.support.tables import collect_tuples

SAMPLE_CSV = "SKU,Notes\na,café\nb,grün\n"


def reference_first_invalid_byte(content: bytes) -> int | None:
    try:
        content.decode()
    except UnicodeDecodeError as error:
        return error.start
    return None


def test_invalid_utf8_offset_matches_python_decoder(spark):
    rng = random.Random(0)
    boundary_bytes = list(
        map(
            bytes.fromhex,
            "00 0a 7f 80 8f 90 9f a0 bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5".split(),
        )
    )
    valid_sequences = [char.encode() for char in "aé\ufffd\ud7ff🙂\U0010ffff"]
    contents = [
        b"".join(
            rng.choices(valid_sequences, k=n % 3) + rng.choices(boundary_bytes, k=n % 5)
        )
        for n in range(50_000)
    ]
    contents.append("é🙂a".encode() * 500_000 + b"\xf0\x9f")
    offsets_df = spark.createDataFrame(pa.table({"content": contents})).select(
        "content", find_invalid_utf8_offset(col("content"))
    )
    assert collect_tuples(offsets_df) == [
        (content, reference_first_invalid_byte(content)) for content in contents
    ]


def test_read_csv_rejects_invalid_byte_in_any_split_but_accepts_replacement_character(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 5_000})
    valid_csv = ("n,note\n" + "1,é\ufffd🙂\n" * 3_000).encode()
    (tmp_path / "a.csv").write_bytes(valid_csv)
    assert set(collect_tuples(read_csv(spark, str(tmp_path)))) == {(1, "é\ufffd🙂")}
    (tmp_path / "b.csv").write_bytes(valid_csv[:20_000] + b"\xff" + valid_csv[20_000:])
    with pytest.raises(UnreadableCsvError, match="b.csv is not UTF-8"):
        read_csv(spark, str(tmp_path), "n int, note string")
