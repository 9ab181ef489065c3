"""The nightly catalog export: from landed API responses to one curated CSV file per feed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    element_at,
    get,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shelfline.config import Config, ConfigSource, resolve_export_configs, save_config
from shelfline.functions.columns import is_one_of, string_array_literal
from shelfline.functions.instants import (
    INGESTION_TIMESTAMP_COLUMN,
    format_timestamp_column,
)
from shelfline.operators.curation import (
    ADDED_COLUMNS,
    COMMON_NAMES,
    DROPPED_FIELDS,
    FLAT_NAMES,
    NESTED_NAMES,
    REQUIRED_COLUMNS,
    label_products,
)
from shelfline.operators.frames import compute_once
from shelfline.operators.joins import Dimension, prefilter_by_bitmap
from shelfline.operators.nested import distinct_layouts, leaf_texts
from shelfline.operators.ordered import with_running_sum
from shelfline.operators.snapshots import get_latest_per_key
from shelfline.plans.feeds.layout import catalog_columns
from shelfline.plans.runs import log
from shelfline.sinks.csv_export import write_csv_files
from shelfline.sources.responses import (
    PAGE_ORDER,
    RECORD_ORDER,
    REQUIRED_KEYS,
    RUN_KEY,
    has_required_fields,
    parse_products,
    product_columns,
    record_leaves,
)
from shelfline.sources.tables import (
    read_documents,
    read_responses,
    read_table,
    table_path,
)
from shelfline.storage import files
from shelfline.storage.scratch import materialize, new_folder

# Columns that curation casts or derives. All other output columns pass through as strings.
CURATED_COLUMNS = (
    "product_id",
    "title",
    "price",
    "category",
    "rating_rate",
    "rating_count",
    *ADDED_COLUMNS,
)
# Source fields of the curated columns. A field that only shares a curated name, such as product_id, passes through.
CURATED_FIELDS = (
    "title",
    "price",
    "category",
    *COMMON_NAMES,
    *FLAT_NAMES,
    *NESTED_NAMES,
)


@dataclass(frozen=True)
class CatalogExport:
    """Export result: the published ``products``, a ``report`` row per file, and the status of all ``runs``."""

    products: DataFrame
    report: DataFrame
    runs: DataFrame


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Return one row per response, with field presence flags and the valid record count for each dialect."""

    def count_valid_records(is_flat: bool) -> Column:
        return size(
            F.filter(
                "products", lambda product: has_required_fields(product, lit(is_flat))
            )
        )

    return parse_products(responses).select(
        *RUN_KEY,
        *PAGE_ORDER,
        "is_good",
        "n_records",
        "has_flat_rate",
        *[f"has_{key}" for key in REQUIRED_KEYS],
        count_valid_records(True).alias("kept_if_flat"),
        count_valid_records(False).alias("kept_if_nested"),
    )


def summarize_runs(pages: DataFrame) -> DataFrame:
    """Return one row per run, with its dialect, row counts and ``status``."""
    is_flat = bool_or("has_flat_rate")
    has_required_keys = least(*[bool_or(f"has_{key}") for key in REQUIRED_KEYS])
    status = (
        when(~bool_and("is_good"), "bad_response")
        .when(F.sum("n_records") == 0, "no_records")
        .when(~has_required_keys, "missing_column")
        .otherwise("ok")
    )
    return pages.groupBy(*RUN_KEY).agg(
        status.alias("status"),
        is_flat.alias("is_flat"),
        F.sum("n_records").alias("rows_in"),
        when(is_flat, F.sum("kept_if_flat"))
        .otherwise(F.sum("kept_if_nested"))
        .alias("rows_out"),
    )


def export_catalogs(responses: DataFrame, destination: Column) -> CatalogExport:
    """Publish each feed's latest successful run to ``destination``, an absolute URI derived from ``feed_id``.

    A first pass over all responses computes only flags and counts to select the runs to publish. Only those
    runs' records are cast and flattened. If a feed has no successful run, any existing file is left unchanged.
    """
    pages = materialize(summarize_pages(responses))
    runs = summarize_runs(pages)
    latest_runs = Dimension(
        get_latest_per_key(
            runs.filter(col("status") == "ok"), ["feed_id"], ["started_at"]
        ),
        RUN_KEY,
    )
    records = materialize(_number_records(responses, pages, latest_runs))

    columns = catalog_columns(distinct_layouts(records, RUN_KEY, RECORD_ORDER))
    header = array_union(
        coalesce("names", string_array_literal([])),
        string_array_literal([*REQUIRED_COLUMNS, *ADDED_COLUMNS]),
    )
    file_metadata = latest_runs.rows.join(columns, RUN_KEY, "left").select(
        *RUN_KEY,
        "rows_in",
        "rows_out",
        "sources",
        header.alias("columns"),
        destination.alias("destination"),
    )
    report = Dimension(
        file_metadata.withColumn(
            "slots", zip_with("columns", "sources", _curated_column_index)
        ),
        RUN_KEY,
    )

    products = label_products(records.filter(col("position").isNotNull()))
    products = products.withColumn(
        INGESTION_TIMESTAMP_COLUMN, format_timestamp_column(col("started_at"))
    )
    targets = report.rows.select("feed_id", "destination", "columns").toDF(
        "file_no", "uri", "header"
    )
    write_csv_files(_build_export_rows(report.join_to(products)), targets)
    log.info("Published %d catalogs", report.n_rows)
    curated = products.select("feed_id", "position", *CURATED_COLUMNS)
    return CatalogExport(curated, report.rows.drop("sources", "slots"), runs)


def _number_records(
    responses: DataFrame, pages: DataFrame, runs: Dimension
) -> DataFrame:
    """Return all records of the given runs with their leaf fields, assigning a ``position`` to valid records.

    Positions come from a running total over the pages, which avoids a global sort of the records.
    """

    def prefilter_by_runs(df: DataFrame) -> DataFrame:
        """Prune rows from other runs before any shuffle."""
        return (
            runs.join_to(df, "semi")
            if runs.is_small
            else prefilter_by_bitmap(df, runs.rows, RUN_KEY)
        )

    is_flat = col("is_flat")
    n_valid = when(is_flat, col("kept_if_flat")).otherwise(col("kept_if_nested"))
    page_counts = runs.join_to(prefilter_by_runs(pages)).select(
        "feed_id", *PAGE_ORDER, is_flat, n_valid.alias("n_kept")
    )
    offsets = with_running_sum(
        page_counts, ["feed_id"], PAGE_ORDER, col("n_kept"), "kept_through"
    )
    # response_id is unique, so this join has no key skew.
    selected_responses = prefilter_by_runs(responses).join(
        offsets.drop("feed_id", "page_no"), "response_id"
    )

    parsed = compute_once(
        parse_products(selected_responses),
        all_leaves=record_leaves(except_for=DROPPED_FIELDS),
    )
    items = transform(
        "products",
        lambda product, index: struct(
            (~has_required_fields(product, is_flat)).alias("is_dropped"),
            index.alias("record_no"),
            product.alias("product"),
        ),
    )
    sorted_items = transform(
        sort_array(items),
        lambda item: item.withField("leaves", get("all_leaves", item["record_no"])),
    )
    exploded = parsed.select(
        *RUN_KEY,
        *PAGE_ORDER,
        "is_flat",
        "n_kept",
        "kept_through",
        posexplode(sorted_items).alias("rank", "item"),
    )
    position = when(
        ~col("item.is_dropped"), col("kept_through") - col("n_kept") + col("rank") + 1
    )
    return exploded.withColumn("record_no", col("item.record_no")).select(
        *RUN_KEY,
        *RECORD_ORDER,
        position.alias("position"),
        *product_columns(col("item.product"), is_flat),
        "item.leaves",
    )


def _curated_column_index(name: Column, source: Column) -> Column:
    """Return an output column's 1-based index in ``CURATED_COLUMNS``, or null for a pass-through column."""
    is_curated = (
        source.isNull()
        | is_one_of(source, CURATED_FIELDS)
        | is_one_of(name, ADDED_COLUMNS)
    )
    index = array_position(string_array_literal(CURATED_COLUMNS), name).cast("int")
    return when(is_curated & (index > 0), index)


def _build_export_rows(products: DataFrame) -> DataFrame:
    """Build each product's CSV cells in the order of its feed's header."""

    def get_cell_value(curated_index: Column, source: Column) -> Column:
        return when(curated_index.isNull(), col("passed")[source]).otherwise(
            element_at("curated", curated_index)
        )

    curated = array(*[col(name).cast("string") for name in CURATED_COLUMNS])
    return compute_once(
        products, curated=curated, passed=leaf_texts(col("leaves"))
    ).select(
        col("feed_id").alias("file_no"),
        "position",
        zip_with("slots", "sources", get_cell_value).alias("cells"),
    )


def run_landed_export(spark: SparkSession, config: ConfigSource) -> CatalogExport:
    """Publish the catalogs of all feeds whose responses have landed at ``RESPONSES_PATH``.

    Each file is written to the configured key under the ``feed_id=<id>`` prefix in ``OUTPUT_BUCKET_NAME``.
    The export report is appended to ``REPORT_PATH``, if set.
    """
    config = Config.load(spark, config)
    responses = read_documents(spark, config["RESPONSES_PATH"], "response_id")
    bucket = files.qualify_uri(spark, config.object_uri("OUTPUT_BUCKET_NAME"))
    destination = concat(
        lit(files.join(bucket, "feed_id=")),
        col("feed_id"),
        lit(f"/{config.output_key}"),
    )
    export = export_catalogs(responses, destination)
    if config.get("REPORT_PATH"):
        export.report.write.mode("append").parquet(config["REPORT_PATH"])
    return export


def catalog_export_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one CSV file per feed from its latest successful run, and return the published products."""
    output = output or new_folder(spark, "catalog-export")
    settings = {
        "RESPONSES_PATH": table_path(data_dir, "api_responses"),
        "STORAGE_ROOT": output,
        "OUTPUT_BUCKET_NAME": "catalogs",
        "REPORT_PATH": files.join(output, "report"),
    }
    return run_landed_export(spark, save_config(spark, output, settings)).products


def catalog_export_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, destination and row counts of every run, using its feed's export config."""
    runs = summarize_runs(summarize_pages(read_responses(spark, data_dir)))
    destinations = resolve_export_configs(read_table(spark, data_dir, "export_configs"))
    status = when(col("destination").isNull(), "bad_config").otherwise(col("status"))
    return runs.join(destinations, "feed_id", "left").select(
        *RUN_KEY,
        status.alias("status"),
        "destination",
        *[
            when(status == "ok", col(name)).alias(name)
            for name in ("rows_in", "rows_out")
        ],
    )
