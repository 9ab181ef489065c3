"""Suggest target column mappings for renamed or unknown headers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    avg,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    log2,
    replace,
    row_number,
    size,
    struct,
    transform,
    when,
)

from shelfline.functions.cells import clean_cell, value_type_flag
from shelfline.functions.columns import is_one_of, string_array_literal
from shelfline.functions.headers import normalize_name_array
from shelfline.functions.instants import INGESTION_TIMESTAMP_COLUMN
from shelfline.operators.frames import compute_once
from shelfline.operators.joins import join_dimension
from shelfline.sources.sheets import STOCK_COLUMNS, get_readable_sheets
from shelfline.sources.tables import read_table, read_uploads
from shelfline.storage.scratch import materialize

# A strong value or name match is enough for a suggestion on its own; weak matches need both signals.
VALUE_WEIGHT = 0.9
NAME_WEIGHT = 0.7
MIN_SCORE = 0.5

# A value's format signature combines its type, length bucket and which of these character classes it contains.
_CHAR_CLASS_PATTERNS = (r"\p{Lu}", r"\p{Ll}", r"[0-9]", r"\s", r"-", r"/", r"\.")

_COLUMN_KEY = ["object_id", "column_no"]


def unknown_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching stock column, if any, for each header that is not in the stock schema."""
    return suggest_columns(
        read_uploads(spark, data_dir), read_table(spark, data_dir, "loaded_stock")
    )


def suggest_columns(objects: DataFrame, loaded_stock: DataFrame) -> DataFrame:
    """Score each unknown header in the readable sheets against the stock columns missing from its sheet.

    ``value_score`` measures how closely its value formats match that column in ``loaded_stock``, and
    ``name_score`` measures name similarity. A header that co-occurs with the column in other sheets is
    likely a different field and is penalised proportionally. Each column is suggested at most once per
    sheet, and ``suggested_column`` is null if no candidate reaches ``MIN_SCORE``.
    """
    unknown_columns = materialize(_find_unknown_columns(objects))
    values = unknown_columns.select(
        *_COLUMN_KEY, size("values").alias("n_values"), explode("values").alias("text")
    )
    signatures = values.withColumn("look", _format_signature(col("text")))
    signature_frequencies = signatures.groupBy(*_COLUMN_KEY, "look").agg(
        F.sum(1 / col("n_values")).alias("share")
    )
    value_scores = (
        join_dimension(
            signature_frequencies, _profile_target_formats(loaded_stock), ["look"]
        )
        .groupBy(*_COLUMN_KEY, "target")
        .agg(F.sum(least("share", "target_share")).alias("value_score"))
    )

    candidates = unknown_columns.drop("values").withColumn(
        "target", explode(string_array_literal(STOCK_COLUMNS))
    )
    candidates = candidates.withColumn(
        "is_taken", array_contains("names", col("target"))
    ).drop("names")
    cooccurrence_rates = candidates.groupBy("name", "target").agg(
        avg(col("is_taken").cast("double")).alias("coexistence")
    )
    scored = (
        join_dimension(candidates, cooccurrence_rates, ["name", "target"])
        .join(value_scores, [*_COLUMN_KEY, "target"], "left")
        .na.fill({"value_score": 0.0})
        .withColumn("name_score", _name_similarity(col("name"), col("target")))
    )
    combined_score = 1 - (1 - VALUE_WEIGHT * col("value_score")) * (
        1 - NAME_WEIGHT * col("name_score")
    )
    scored = scored.withColumn(
        "score",
        when(col("is_taken"), 0.0).otherwise(combined_score * (1 - col("coexistence"))),
    )

    # Window partitions stay small: one header's eight candidates, or one sheet's headers.
    header_window = Window.partitionBy(*_COLUMN_KEY).orderBy(desc("score"), "target")
    target_window = Window.partitionBy("object_id", "target").orderBy(
        desc("score"), "column_no"
    )
    best_matches = scored.withColumn("rank", row_number().over(header_window)).filter(
        col("rank") == 1
    )
    is_suggested = (row_number().over(target_window) == 1) & (col("score") >= MIN_SCORE)
    return best_matches.select(
        *_COLUMN_KEY,
        "header",
        when(is_suggested, col("target")).alias("suggested_column"),
        "score",
        "name_score",
        "value_score",
    )


def _find_unknown_columns(objects: DataFrame) -> DataFrame:
    sheets = compute_once(
        get_readable_sheets(objects), names=normalize_name_array(col("header"))
    )

    def describe_if_unknown(name: Column, index: Column) -> Column:
        values = array_compact(
            transform("rows", lambda cells: clean_cell(get(cells, index)))
        )
        column_info = struct(
            index.cast("bigint").alias("column_no"),
            get("header", index).alias("header"),
            name.alias("name"),
            values.alias("values"),
        )
        return when(
            ~is_one_of(name, [*STOCK_COLUMNS, INGESTION_TIMESTAMP_COLUMN]), column_info
        )

    return sheets.select(
        "object_id",
        "names",
        inline(array_compact(transform("names", describe_if_unknown))),
    )


def _profile_target_formats(loaded_stock: DataFrame) -> DataFrame:
    """Return each format signature's relative frequency per column. Only a few thousand signatures are possible."""
    counts = (
        loaded_stock.select(*[col(name).cast("string") for name in STOCK_COLUMNS])
        .unpivot([], list(STOCK_COLUMNS), "target", "text")
        .withColumn("text", clean_cell(col("text")))
        .dropna()
        .groupBy("target", _format_signature(col("text")).alias("look"))
        .count()
    )
    frequency = col("count") / F.sum("count").over(Window.partitionBy("target"))
    return counts.select("look", "target", frequency.alias("target_share"))


def _format_signature(text: Column) -> Column:
    """Build a format signature: type alone for numbers and booleans, plus character classes and length bucket for text."""
    char_class_flags = concat(
        *[
            text.rlike(pattern).cast("int").cast("string")
            for pattern in _CHAR_CLASS_PATTERNS
        ]
    )
    length_bucket = floor(log2(length(text) + 1))
    is_plain_text = value_type_flag(text) == value_type_flag(lit("text"))
    return concat_ws(
        ":",
        value_type_flag(text),
        when(is_plain_text, char_class_flags),
        when(is_plain_text, length_bucket),
    )


def _name_similarity(name: Column, target: Column) -> Column:
    """Return Levenshtein similarity from 0 to 1; at least 0.8 if the name abbreviates or slightly extends the target."""
    source_name = replace(name, lit("_"), lit(""))
    target_name = replace(target, lit("_"), lit(""))
    length_diff = length(target_name) - length(source_name)
    distance = levenshtein(source_name, target_name)
    is_abbreviation = (distance == length_diff) & (length(source_name) >= 3)
    extends_target = source_name.contains(target_name) & (
        length(source_name) <= 3 * length(target_name)
    )
    similarity = 1 - distance / greatest(length(source_name), length(target_name))
    return greatest(similarity, when(is_abbreviation | extends_target, 0.8))
