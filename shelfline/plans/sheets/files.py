"""CSV load for sheets stored as files, with encoding validation before parsing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, format_string, lit, when

from shelfline.config import Config, ConfigSource
from shelfline.operators.cleaning import stamp
from shelfline.operators.frames import write_with_metrics
from shelfline.plans.runs import RunReport, log
from shelfline.sinks.targets import open_target
from shelfline.sources.sheet_files import read_sheet_files
from shelfline.sources.sheets import get_accepted_rows, validate_and_materialize_sheets
from shelfline.storage.scratch import cleaned_up
from shelfline.storage.store import Store

# Limits log output only; the report contains every error.
_MAX_LOGGED_ERRORS = 10


def run_file_load(
    spark: SparkSession, config: ConfigSource, at: datetime | None = None
) -> RunReport:
    """Load every stock sheet file listed in the table at ``INPUT_LISTING_PATH``, each atomically.

    The listing has a unique ``object_id`` and an absolute ``uri`` per file, and loaded rows retain the ID. A file
    that is not valid UTF-8 or fails sheet validation is rejected entirely, without blocking the others.
    Each file's status is written to ``files`` in the store at ``REPORT_PATH``; error messages include its URI.
    """
    config = Config.load(spark, config)
    target = open_target(spark, config)
    report_store = Store(spark, config["REPORT_PATH"])
    with cleaned_up(spark), report_store.transaction() as transaction:
        sheets = validate_and_materialize_sheets(
            read_sheet_files(spark.read.parquet(config["INPUT_LISTING_PATH"]))
        )
        metric_exprs = {
            "rows_in": col("n_rows"),
            "refused": col("error").isNotNull().cast("int"),
        }
        _, metrics = write_with_metrics(
            _build_file_statuses(sheets),
            lambda df: transaction.append("files", df),
            **metric_exprs
        )
        rows = stamp(get_accepted_rows(sheets, ["object_id"]).drop("row_no"), at)
        rows_out = target.append(rows)
        for (error,) in (
            transaction.written("files")
            .select("error")
            .na.drop()
            .take(_MAX_LOGGED_ERRORS)
        ):
            log.warning("%s", error)
    return RunReport(
        metrics["rows_in"], rows_out, rows.columns, target.address, metrics["refused"]
    ).logged()


def get_file_load_status(spark: SparkSession, config: ConfigSource) -> DataFrame:
    """Return the size, status and target row count of each file processed with this config."""
    config = Config.load(spark, config)
    counts = (
        open_target(spark, config)
        .read()
        .groupBy("object_id")
        .agg(count(lit(1)).alias("rows_in_target"))
    )
    file_statuses = (
        Store(spark, config["REPORT_PATH"])
        .read("files")
        .select("object_id", "n_bytes", "status", "first_bad_byte")
    )
    return file_statuses.join(counts, "object_id", "left").na.fill(
        {"rows_in_target": 0}
    )


def _build_file_statuses(sheets: DataFrame) -> DataFrame:
    has_invalid_utf8 = col("first_bad_byte").isNotNull()
    is_rejected = col("reason").isNotNull()
    reason = when(col("n_bytes").isNull(), "no_file").otherwise(col("reason"))
    status = (
        when(has_invalid_utf8, "not_utf8")
        .when(is_rejected, "refused")
        .otherwise("loaded")
    )
    error = when(
        has_invalid_utf8,
        format_string("%s is not UTF-8 from byte %d on", "uri", "first_bad_byte"),
    ).when(is_rejected, format_string("%s was refused: %s", "uri", reason))
    with_status = sheets.withColumns({"status": status, "error": error})
    return with_status.select(
        "object_id", "uri", "n_bytes", "n_rows", "status", "first_bad_byte", "error"
    )
