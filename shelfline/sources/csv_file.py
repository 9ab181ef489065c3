"""Parallel reading of large CSV files, including those with multiline quoted cells.

Spark's built-in reader processes each multiline file in a single task, silently truncates rows
with extra cells, and infers dates and loosely formatted numbers. This reader uses splittable
plain text input instead. A single pass infers the types and checks that every line is valid UTF-8
and a complete record. Lines are reassembled into records only if some line is not a record.
"""

from collections.abc import Collection
from dataclasses import dataclass
from urllib import parse

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    from_json,
    get,
    is_valid_utf8,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from shelfline.functions.cells import (
    CELL_TYPES,
    MISSING_TOKENS,
    inferred_type,
    parse_as,
    nullify_missing,
    value_type_flag,
)
from shelfline.functions.csv_text import (
    ends_inside_quotes,
    is_blank,
    split_cells,
    split_records,
    unquote,
    split_raw_cells,
)
from shelfline.functions.headers import deduplicate_names, parse_header_names
from shelfline.functions.text import strip
from shelfline.operators.frames import compute_once
from shelfline.operators.joins import join_dimension
from shelfline.storage import files
from shelfline.storage.scratch import materialize

# Number of bytes sampled from the start of a file to detect its line ending.
_HEAD_BYTES = 1 << 20


class UnreadableCsvError(ValueError):
    """The input is not UTF-8, has no header, ends inside a quoted cell or has a row longer than its header."""


@dataclass(frozen=True)
class _CsvProfile:
    """Statistics from a single pass over the records. ``types`` has one entry per header column."""

    types: list[str]
    most_cells: int
    has_open_quote: bool
    n_headers: int
    n_files_with_header: int


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_values: Collection[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a UTF-8 CSV file, or a directory of files that all have the same header.

    Cells matching ``null_values`` become null, and short rows are padded with nulls. Strings are not
    trimmed. Without a schema, column names come from the header and each type is inferred from all
    values as bigint, double, boolean or string. An explicit schema is applied by position, and a
    value that cannot be cast fails the job. Encodings are not detected and invalid bytes are not
    replaced: any file that is not UTF-8 raises ``UnreadableCsvError`` with the file name.
    """
    pattern = files.escape_glob(path)
    lines = spark.read.text(pattern)
    records = lines.select(
        col("_metadata.file_path").alias("file"), col("value").alias("record")
    )
    records = records.filter(~is_blank(col("record")))
    first_split_records = records.filter(col("_metadata.file_block_start") == 0)
    first_row = first_split_records.select("record", split_cells(col("record"))).first()

    profile = None
    if first_row is not None:
        header_line, header = first_row
        records = records.withColumn("is_header", col("record") == header_line)
        profile = _profile_records(
            records, len(header), null_values, infer=schema is None
        )
    n_files = len(lines.inputFiles())
    if (
        profile is None
        or profile.has_open_quote
        or not profile.n_headers == profile.n_files_with_header == n_files
    ):
        records = _read_multiline_records(spark, pattern, _detect_line_ending(lines))
        header = _get_common_header(records, path)
        profile = _profile_records(
            records, len(header), null_values, infer=schema is None
        )
    if profile.most_cells > len(header):
        raise UnreadableCsvError(
            f"{path} has a row of {profile.most_cells} cells under a header of {len(header)}"
        )

    if schema is None:
        column_types = dict(
            zip(deduplicate_names(parse_header_names(header)), profile.types)
        )
    else:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        column_types = {field.name: field.dataType.simpleString() for field in fields}
        if len(column_types) != len(header):
            raise ValueError(
                f"{path} has {len(header)} columns, but the schema has {len(column_types)}"
            )
    rows = compute_once(
        records.filter(~col("is_header")), cells=split_raw_cells(col("record"))
    )
    cells = rows.select(
        *[unquote(get("cells", i)).alias(f"_{i}") for i in range(len(column_types))]
    )
    return cells.select(
        *[
            _cast_csv_cell(
                nullify_missing(col(f"_{i}"), null_values),
                name,
                cell_type,
                is_checked=schema is None,
            ).alias(name)
            for i, (name, cell_type) in enumerate(column_types.items())
        ]
    )


def read_exported_csv(
    spark: SparkSession, directory: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_csv`` with Spark's built-in reader. Only empty cells become null.

    The built-in reader uses one task per file, which suits a directory that was written in parallel.
    """
    string_schema = StructType(
        [StructField(f"_{i}", StringType()) for i in range(len(schema))]
    )
    # If unset, charToEscapeQuoteEscaping defaults to NUL, which the reader then drops from quoted text.
    quote_options = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
    reader = spark.read.options(
        header=True, multiLine=True, lineSep="\n", mode="FAILFAST", **quote_options
    )
    cells = reader.csv(
        files.escape_glob(directory), string_schema, recursiveFileLookup=True
    )

    def parse_cell(cell: Column, field: StructField) -> Column:
        is_json = isinstance(field.dataType, (ArrayType, MapType, StructType))
        return (
            from_json(cell, field.dataType) if is_json else cell.cast(field.dataType)
        ).alias(field.name)

    return cells.select(
        *[
            parse_cell(nullif(col(f"_{i}"), lit("")), field)
            for i, field in enumerate(schema)
        ]
    )


def _cast_csv_cell(cell: Column, name: str, cell_type: str, is_checked: bool) -> Column:
    if cell_type == "string":
        return cell
    if is_checked:
        return strip(cell).cast(cell_type)
    value = (
        parse_as(strip(cell), cell_type)
        if cell_type in CELL_TYPES
        else strip(cell).try_cast(cell_type)
    )
    return when(
        cell.isNotNull(),
        coalesce(value, raise_error(f"A value in column {name} is not a {cell_type}")),
    )


def _profile_records(
    records: DataFrame, n_columns: int, null_values: Collection[str], infer: bool
) -> _CsvProfile:
    """Profile the records. Cells beyond ``n_columns`` are grouped as one column to bound the collected result."""
    invalid_utf8_file = when(~is_valid_utf8("record"), col("file"))
    checked = compute_once(
        records,
        is_open=ends_inside_quotes(col("record")),
        damaged_file=invalid_utf8_file,
    )
    cells = checked.select(
        when(col("is_header"), col("file")).alias("header_of"),
        "is_open",
        "damaged_file",
        posexplode(split_raw_cells(col("record"))).alias("cell_no", "cell"),
    ).withColumn("cell", unquote(col("cell")))
    text = when(
        col("header_of").isNull(), strip(nullify_missing(col("cell"), null_values))
    )
    stats_df = (
        cells.withColumn("text", text if infer else lit(None).cast("string"))
        .groupBy(
            least("cell_no", lit(n_columns)).alias("column_no"),
            "header_of",
            "damaged_file",
        )
        .agg(
            bit_or(value_type_flag(col("text"))).alias("kinds"),
            bool_or("is_open").alias("is_open"),
            count("header_of").alias("n_headers"),
            F.max("cell_no").alias("cell_no"),
        )
        .groupBy("column_no")
        .agg(
            inferred_type(bit_or("kinds")).alias("type"),
            F.max("cell_no").alias("cell_no"),
            bool_or("is_open").alias("is_open"),
            F.sum("n_headers").alias("n_headers"),
            count("header_of").alias("n_files"),
            F.min("damaged_file").alias("damaged_file"),
        )
    )
    column_stats = sorted(stats_df.collect())
    types = [column.type for column in column_stats[:n_columns]]
    first_column = column_stats[0]
    if first_column.damaged_file:
        raise UnreadableCsvError(
            f"{parse.unquote(first_column.damaged_file)} is not UTF-8"
        )
    return _CsvProfile(
        types,
        column_stats[-1].cell_no + 1,
        first_column.is_open,
        first_column.n_headers,
        first_column.n_files,
    )


def _get_common_header(records: DataFrame, path: str) -> list[str]:
    headers = (
        records.filter("is_header")
        .select(split_cells(col("record")))
        .distinct()
        .take(2)
    )
    if len(headers) != 1:
        raise UnreadableCsvError(
            f"The files in {path} have different headers"
            if headers
            else f"{path} has no header"
        )
    return headers[0][0]


def _detect_line_ending(lines: DataFrame) -> str:
    """Return CR if it dominates the start of the input, else LF. This keeps lines short without affecting the records."""
    samples = (
        files.read_head(lines.sparkSession, parse.unquote(uri), _HEAD_BYTES)
        for uri in sorted(lines.inputFiles())
    )
    sample = next(filter(None, samples), b"")
    return "\r" if sample.count(b"\r") > 2 * sample.count(b"\n") else "\n"


def _read_multiline_records(
    spark: SparkSession, pattern: str, line_sep: str
) -> DataFrame:
    """Split files on ``line_sep`` and reassemble the records, returning ``file``, ``record`` and ``is_header``.

    Whether a file split begins inside a quoted cell depends on all preceding text. Each split is
    therefore scanned for both cases, and a scan over the per-split summaries resolves which applies.
    """
    line = col("line")
    lines = spark.read.text(pattern, lineSep=line_sep).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
    )
    lines = lines.withColumns(
        {
            "from_closed": ends_inside_quotes(line),
            "from_open": ends_inside_quotes(concat(lit('"'), line)),
        }
    )
    lines = materialize(
        _scan_quotes(lines, Window.partitionBy("file", "split").orderBy("line_no"))
    )

    summaries = lines.groupBy("file", "split").agg(
        *[
            max_by(f"open_if_{case}", "line_no").alias(f"from_{case}")
            for case in ("closed", "open")
        ],
        *[
            F.max(f"starts_if_{case}").alias(f"n_if_{case}")
            for case in ("closed", "open")
        ],
    )
    file_window = Window.partitionBy("file").orderBy("split")
    splits = _scan_quotes(summaries, file_window).withColumns(
        {
            "begins_open": col("was_open_if_closed"),
            "is_last": lead("split").over(file_window).isNull(),
        }
    )
    n_records = when(col("begins_open"), col("n_if_open")).otherwise(col("n_if_closed"))
    splits = materialize(
        splits.withColumn(
            "records_before", F.sum(n_records).over(file_window) - n_records
        )
    )
    unclosed = (
        splits.filter(col("is_last") & col("open_if_closed")).select("file").first()
    )
    if unclosed:
        raise UnreadableCsvError(f"{unclosed[0]} ends inside a quoted cell")

    def resolve_column(prefix: str) -> Column:
        return when(col("begins_open"), col(f"{prefix}_if_open")).otherwise(
            col(f"{prefix}_if_closed")
        )

    numbered = join_dimension(
        lines,
        splits.select("file", "split", "begins_open", "records_before"),
        ["file", "split"],
    )
    numbered = numbered.withColumn(
        "record_no", col("records_before") + resolve_column("starts")
    )
    is_complete = ~resolve_column("was_open") & ~resolve_column("open")
    fragments = sort_array(collect_list(struct("split", "line_no", "line")))["line"]
    merged = (
        numbered.filter(~is_complete)
        .groupBy("file", "record_no")
        .agg(array_join(fragments, line_sep).alias("line"))
    )
    # The input was split on only one line ending, so a line may still hold several records separated by the other.
    records = materialize(
        numbered.filter(is_complete)
        .select("file", "record_no", "line")
        .unionByName(merged)
        .select(
            "file", "record_no", posexplode(split_records(line)).alias("part", "record")
        )
    )
    position = struct("record_no", "part")
    headers = records.groupBy("file").agg(F.min(position).alias("header_at"))
    return join_dimension(records, headers, ["file"]).select(
        "file", "record", (position == col("header_at")).alias("is_header")
    )


def _scan_quotes(chunks: DataFrame, window: WindowSpec) -> DataFrame:
    """Track the quote state across text chunks for both initial states of the window, closed and open.

    ``from_closed`` and ``from_open`` indicate whether a chunk ends inside quotes given that entry
    state, so each chunk either sets, preserves or toggles the state. The state after a chunk is the
    last one set, flipped once for each toggle since. For both initial states, adds the state before
    and after each chunk and the running count of records started.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_toggled = (
        count_if(col("from_closed") & ~col("from_open")).over(running_window) % 2 == 1
    )
    chunks = chunks.withColumn("_swapped", is_toggled)
    fixed_state = when(
        col("from_closed") == col("from_open"), col("from_closed") != col("_swapped")
    )
    chunks = chunks.withColumn(
        "_fixed", last(fixed_state, ignorenulls=True).over(running_window)
    )
    initial_states = {"closed": False, "open": True}
    base_states = {
        case: coalesce("_fixed", lit(is_open))
        for case, is_open in initial_states.items()
    }
    chunks = chunks.withColumns(
        {
            f"open_if_{case}": state != col("_swapped")
            for case, state in base_states.items()
        }
    )
    chunks = chunks.withColumns(
        {
            f"was_open_if_{case}": lag(f"open_if_{case}", 1, is_open).over(window)
            for case, is_open in initial_states.items()
        }
    )
    counts = {
        f"starts_if_{case}": count_if(~col(f"was_open_if_{case}")).over(running_window)
        for case in initial_states
    }
    return chunks.withColumns(counts).drop(
        "from_closed", "from_open", "_swapped", "_fixed"
    )
