"""Profile uploaded sheets and report data quality issues without loading them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    arrays_zip,
    bit_or,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from shelfline.functions.cells import (
    clean_cell,
    inferred_type,
    nullify_missing,
    value_type_flag,
)
from shelfline.functions.headers import (
    header_to_column_names,
    deduplicate_name_array,
    normalize_name_array,
    parse_header_array,
)
from shelfline.operators.frames import compute_once, write_with_counts
from shelfline.operators.joins import join_dimension
from shelfline.operators.ordered import with_previous_row
from shelfline.plans.runs import log
from shelfline.sources.sheets import (
    validate_sheets,
    parse_sheets,
    get_readable_sheets,
    get_rejected_sheets,
    explode_sheet_cells,
)
from shelfline.sources.tables import read_uploads
from shelfline.storage.scratch import materialize
from shelfline.storage.store import Store, Transaction


def report_unreadable(sheets: DataFrame, transaction: Transaction) -> None:
    """Record sheets with parse errors in the ``unreadable`` table and log the count."""
    parse_errors = sheets.filter(col("fault").isNotNull()).select(
        "object_id", "bucket", "object_key", "fault"
    )
    _, counts = write_with_counts(
        parse_errors, lambda df: transaction.append("unreadable", df)
    )
    if counts["rows"]:
        log.error(
            "%d sheets are unreadable; they are listed in %s",
            counts["rows"],
            transaction.root,
        )


def csv_scan_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every cell of every readable sheet, unquoted but not trimmed, with missing values as null."""
    sheets = materialize(parse_sheets(read_uploads(spark, data_dir)).drop("content"))
    with Store.at(spark, output, "sheet-scan").transaction() as transaction:
        report_unreadable(sheets, transaction)
    cells = explode_sheet_cells(sheets.filter(col("fault").isNull()))
    return cells.withColumn("value", nullify_missing(col("cell"))).drop("cell")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each sheet from all of its values."""
    cells = explode_sheet_cells(
        get_readable_sheets(read_uploads(spark, data_dir))
    ).withColumn("text", clean_cell(col("cell")))
    return cells.groupBy("object_id", "column_no").agg(
        inferred_type(bit_or(value_type_flag(col("text")))).alias("inferred_type"),
        count_if(col("text").isNull()).alias("n_missing"),
        count("text").alias("n_values"),
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's parsed and normalised name. Sheets without data rows keep their parsed names."""
    sheets = compute_once(
        get_readable_sheets(read_uploads(spark, data_dir)),
        read_name=parse_header_array(col("header")),
    )
    parsed_names = col("read_name")
    column_names = when(
        size("rows") > 0, deduplicate_name_array(normalize_name_array(parsed_names))
    ).otherwise(parsed_names)
    columns = arrays_zip("read_name", column_names.alias("column_name"))
    return sheets.select(
        "object_id", posexplode(columns).alias("column_no", "column")
    ).select(
        "object_id", col("column_no").cast("bigint").alias("column_no"), "column.*"
    )


def csv_object_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine sheets that fail validation and report each one's rejection reason and first invalid row."""
    rejected = get_rejected_sheets(validate_sheets(read_uploads(spark, data_dir)))
    quarantined = Store.at(spark, output, "sheet-quarantine").replace(
        "quarantine", rejected
    )
    return quarantined.select(
        "object_id", "bucket", "object_key", "reason", "first_bad_row", "n_bad_rows"
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added to or removed from each sheet since the same sender's previous upload."""
    names = array_distinct(normalize_name_array(col("header"))).alias("names")
    sheets = get_readable_sheets(read_uploads(spark, data_dir))
    headers = materialize(sheets.select("bucket", "uploaded_at", "object_id", names))
    header_pairs = with_previous_row(
        headers, ["bucket"], ["uploaded_at", "object_id"], ["names"]
    )

    def diff_columns(left_col: str, right_col: str, change_type: str) -> Column:
        change = lit(change_type).alias("change")
        return transform(
            array_except(left_col, right_col),
            lambda name: struct(name.alias("column_name"), change),
        )

    differences = concat(
        diff_columns("names", "previous.names", "added"),
        diff_columns("previous.names", "names", "removed"),
    )
    return header_pairs.select(
        "object_id",
        "bucket",
        col("previous.object_id").alias("previous_object_id"),
        inline(differences),
    ).select("object_id", "column_name", "bucket", "previous_object_id", "change")


def csv_resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate uploads from the same sender, whose rows a load would append twice.

    Two sheets are duplicates if they have the same column names and cleaned rows. Row order,
    column order, quoting, padding and line endings are ignored.
    """
    sheets = get_readable_sheets(read_uploads(spark, data_dir)).filter(size("rows") > 0)
    names = header_to_column_names(col("header"))
    indexed_names = transform(
        names, lambda name, index: struct(name.alias("name"), index.alias("at"))
    )
    sheets = compute_once(sheets, columns=sort_array(indexed_names))

    def canonicalize_row(cells: Column) -> Column:
        return transform(col("columns.at"), lambda index: clean_cell(get(cells, index)))

    content = struct(
        col("columns.name"), sort_array(transform("rows", canonicalize_row))
    )
    upload_columns = ["object_id", "bucket", "object_key", "uploaded_at"]
    n_rows = size("rows").cast("bigint")
    digest = sha2(to_json(content), 256)
    digests = materialize(
        sheets.select(*upload_columns, n_rows.alias("n_rows"), digest.alias("digest"))
    )
    first_object_id = F.min(struct("uploaded_at", "object_id"))["object_id"]
    originals = digests.groupBy("bucket", "digest").agg(
        first_object_id.alias("original_object_id")
    )
    return (
        join_dimension(digests, originals, ["bucket", "digest"])
        .filter(col("object_id") != col("original_object_id"))
        .select(*upload_columns, "original_object_id", "n_rows")
    )
