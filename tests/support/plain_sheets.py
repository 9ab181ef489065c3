"""Pure-Python reference implementations of the sheet jobs, parsing each CSV character by character."""

import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime

from tests.support.tables import Row, Tables

INGESTION_TIMESTAMP = "2025-04-01T02:00:00+00:00"
COLUMNS = (
    "sku",
    "item_name",
    "warehouse",
    "unit_price",
    "quantity",
    "in_stock",
    "counted_on",
    "notes",
)
COLUMN_TYPES = {"unit_price": "double", "quantity": "bigint", "in_stock": "boolean"}
# Cell values that are read as null.
MISSING_TOKENS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
}


@dataclass
class ParsedCsv:
    header: list[str] = field(default_factory=list)
    rows: list[list[str]] = field(default_factory=list)
    fault: str | None = None

    def column(self, index: int) -> list[str | None]:
        return [
            (
                row[index]
                if index < len(row) and row[index] not in MISSING_TOKENS
                else None
            )
            for row in self.rows
        ]

    def stripped(self, index: int) -> list[str | None]:
        return [cell and cell.strip() for cell in self.column(index)]


def parse_csv(content: str | None) -> ParsedCsv:
    text = (content or "").removeprefix("\ufeff") + "\n"
    records = []
    cells = []
    cell = ""
    state = "start"
    record_start = 0
    pos = 0
    while pos < len(text):
        char = text[pos]
        if state == "quoted":
            if char != '"':
                cell += char
            elif text[pos + 1] == '"':
                cell, pos = cell + '"', pos + 1
            else:
                state = "plain"
        elif char == '"' and state == "start":
            state = "quoted"
        elif char in ",\r\n":
            cells, cell, state = [*cells, cell], "", "start"
            if char != ",":
                if text[record_start:pos].strip(" \t"):
                    records.append(cells)
                cells, record_start = [], pos + 1
        else:
            cell, state = cell + char, "plain"
        pos += 1
    if state == "quoted":
        return ParsedCsv(fault="open_quote")
    if not records:
        return ParsedCsv(fault="no_header")
    header, *rows = records
    return ParsedCsv(
        header,
        rows,
        "long_row" if any(len(row) > len(header) for row in rows) else None,
    )


def format_utc_timestamp(utc_time: datetime) -> str:
    return utc_time.isoformat() + "+00:00"


def get_first_match(conditions: dict[str, object], default: str) -> str:
    return next((name for name, condition in conditions.items() if condition), default)


def normal(name: str) -> str:
    joined = "_".join(name.strip().lower().split())
    return "".join(char if char.isalnum() else "_" for char in joined)


def parse_column_names(header: list[str]) -> list[str]:
    seen, names = Counter(), []
    for position, cell in enumerate(header):
        names.append(
            f"Unnamed: {position}"
            if cell == ""
            else cell + (f".{seen[cell]}" if seen[cell] else "")
        )
        seen[cell] += 1
    return names


def column_names(header: list[str]) -> list[str]:
    normalized_names = [normal(name) for name in parse_column_names(header)]
    unique_names = []
    for name in normalized_names:
        candidate, suffix = name, 0
        while candidate in unique_names or (suffix and candidate in normalized_names):
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names.append(candidate)
    return unique_names


def is_integer(text: str) -> bool:
    return bool(re.fullmatch(r"[+-]?[0-9]+", text))


def try_cast(text: str | None, data_type: str | None) -> object:
    """Cast text to the given type, returning None if it is null or the cast fails."""
    if text is None or data_type in (None, "string"):
        return text
    if data_type == "bigint":
        return int(text) if is_integer(text) and -(2**63) <= int(text) < 2**63 else None
    if data_type == "double":
        return (
            float(text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
            else None
        )
    return {"true": True, "false": False}.get(text.lower())


def inferred_type(values: list[str]) -> str:
    if not values:
        return "double"
    for data_type in ("bigint", "double", "boolean"):
        if all(try_cast(text, data_type) is not None for text in values):
            return (
                "string"
                if data_type == "double" and all(map(is_integer, values))
                else data_type
            )
    return "string"


def validate_sheet(sheet: ParsedCsv) -> tuple[str | None, list[int]]:
    """Return the rejection reason (None if the sheet is valid) and the 1-based numbers of the invalid rows."""
    if sheet.fault:
        return sheet.fault, [
            row_no
            for row_no, row in enumerate(sheet.rows, 1)
            if len(row) > len(sheet.header)
        ]
    names = [normal(name) for name in sheet.header]
    if len(set(names)) < len(names) or not set(names) <= {
        *COLUMNS,
        "ingestion_timestamp",
    }:
        return "bad_header", []
    bad_rows = {
        row_no
        for column_no, name in enumerate(names)
        for row_no, text in enumerate(sheet.stripped(column_no), 1)
        if text is not None and try_cast(text, COLUMN_TYPES.get(name)) is None
    }
    return "bad_value" if bad_rows else None, sorted(bad_rows)


def cast_rows(sheet: ParsedCsv) -> list[Row]:
    if validate_sheet(sheet)[0]:
        return []
    columns = {
        normal(name): sheet.stripped(column_no)
        for column_no, name in enumerate(sheet.header)
    }
    return [
        {
            name: (
                try_cast(columns[name][i], COLUMN_TYPES.get(name))
                if name in columns
                else None
            )
            for name in COLUMNS
        }
        for i in range(len(sheet.rows))
    ]


def parse_uploads(tables: Tables) -> list[tuple[Row, ParsedCsv]]:
    uploads = sorted(
        tables.rows("csv_objects"),
        key=lambda upload: (upload["uploaded_at"], upload["object_id"]),
    )
    return [(upload, parse_csv(upload["content"])) for upload in uploads]


def get_readable_uploads(tables: Tables) -> list[tuple[Row, ParsedCsv]]:
    return [
        (upload, sheet) for upload, sheet in parse_uploads(tables) if not sheet.fault
    ]


def csv_load_job(tables: Tables) -> list[Row]:
    return [
        {**row, "ingestion_timestamp": INGESTION_TIMESTAMP}
        for _, sheet in parse_uploads(tables)
        for row in cast_rows(sheet)
    ]


def stream_csv_load(tables: Tables) -> list[Row]:
    return [
        {
            "object_id": upload["object_id"],
            "row_no": row_no,
            **row,
            "ingestion_timestamp": format_utc_timestamp(upload["uploaded_at"]),
        }
        for upload, sheet in parse_uploads(tables)
        for row_no, row in enumerate(cast_rows(sheet), 1)
    ]


def csv_load_restart(tables: Tables) -> list[Row]:
    return [
        {
            "object_id": upload["object_id"],
            "status": "refused" if validate_sheet(sheet)[0] else "loaded",
            "rows_in_target": len(cast_rows(sheet)),
            "rows_with_quantity": sum(
                row["quantity"] is not None for row in cast_rows(sheet)
            ),
        }
        for upload, sheet in parse_uploads(tables)
    ]


def csv_object_quarantine(tables: Tables) -> list[Row]:
    return [
        {
            **{name: upload[name] for name in ("object_id", "bucket", "object_key")},
            "reason": reason,
            "first_bad_row": min(bad_rows, default=None),
            "n_bad_rows": len(bad_rows) or None,
        }
        for upload, sheet in parse_uploads(tables)
        for reason, bad_rows in [validate_sheet(sheet)]
        if reason
    ]


def csv_scan_cells(tables: Tables) -> list[Row]:
    return [
        {
            "object_id": upload["object_id"],
            "row_no": row_no,
            "column_no": column_no,
            "header": header,
            "value": value,
        }
        for upload, sheet in get_readable_uploads(tables)
        for column_no, header in enumerate(sheet.header)
        for row_no, value in enumerate(sheet.column(column_no), 1)
    ]


def csv_type_inference(tables: Tables) -> list[Row]:
    return [
        {
            "object_id": upload["object_id"],
            "column_no": column_no,
            "inferred_type": inferred_type(non_null_values),
            "n_missing": len(sheet.rows) - len(non_null_values),
            "n_values": len(non_null_values),
        }
        for upload, sheet in get_readable_uploads(tables)
        if sheet.rows
        for column_no in range(len(sheet.header))
        for non_null_values in [
            [text for text in sheet.stripped(column_no) if text is not None]
        ]
    ]


def normalize_column_names(tables: Tables) -> list[Row]:
    return [
        {
            "object_id": upload["object_id"],
            "column_no": column_no,
            "read_name": parsed_name,
            "column_name": name if sheet.rows else parsed_name,
        }
        for upload, sheet in get_readable_uploads(tables)
        for column_no, (parsed_name, name) in enumerate(
            zip(parse_column_names(sheet.header), column_names(sheet.header))
        )
    ]


def csv_header_drift(tables: Tables) -> list[Row]:
    result, previous_by_bucket = [], {}
    for upload, sheet in get_readable_uploads(tables):
        names, bucket = set(map(normal, sheet.header)), upload["bucket"]
        if bucket in previous_by_bucket:
            previous_id, previous_names = previous_by_bucket[bucket]
            result += [
                {
                    "object_id": upload["object_id"],
                    "column_name": name,
                    "bucket": bucket,
                    "previous_object_id": previous_id,
                    "change": "added" if name in names else "removed",
                }
                for name in names ^ previous_names
            ]
        previous_by_bucket[bucket] = upload["object_id"], names
    return result


def csv_load_evolving_schema(tables: Tables) -> list[Row]:
    column_stats = {}
    for upload, sheet in get_readable_uploads(tables):
        for column_no, name in enumerate(
            column_names(sheet.header) if sheet.rows else []
        ):
            initial_stats = {
                "column_name": name,
                "n_objects": 0,
                "n_values": 0,
                "first_object_id": upload["object_id"],
            }
            stats = column_stats.setdefault(name, initial_stats)
            stats["n_objects"] += 1
            stats["n_values"] += sum(
                cell is not None for cell in sheet.column(column_no)
            )
    return [
        stats for name, stats in column_stats.items() if name != "ingestion_timestamp"
    ]


def parse_config(body: str | None, required_keys: tuple[str, ...]) -> dict | None:
    try:
        config = json.loads(body or "")
    except ValueError:
        return None
    return (
        config
        if isinstance(config, dict)
        and all(isinstance(config.get(key), str) for key in required_keys)
        else None
    )


def option(config: dict, key: str, default: str) -> str:
    return config[key] if isinstance(config.get(key), str) else default


def resolve_requested_loads(
    tables: Tables,
) -> list[tuple[int, dict | None, Row | None, ParsedCsv | None]]:
    required_keys = (
        "INPUT_BUCKET_NAME",
        "INPUT_KEY_NAME",
        "DB_HOST",
        "DB_USER",
        "DB_PASSWORD",
        "DB_NAME",
    )
    objects = {
        (upload["bucket"], upload["object_key"]): (upload, sheet)
        for upload, sheet in parse_uploads(tables)
    }
    loads = []
    for row in sorted(tables.rows("load_configs"), key=lambda row: row["config_id"]):
        config = parse_config(row["body"], required_keys)
        source_object = config and objects.get(
            (config["INPUT_BUCKET_NAME"], config["INPUT_KEY_NAME"])
        )
        loads.append((row["config_id"], config, *(source_object or (None, None))))
    return loads


def csv_load_preflight(tables: Tables) -> list[Row]:
    result = []
    for config_id, config, upload, sheet in resolve_requested_loads(tables):
        conditions = {
            "bad_config": not config,
            "no_object": not upload,
            "unreadable": sheet and sheet.fault,
        }
        status = get_first_match(
            {**conditions, "empty": sheet and not sheet.rows}, "ready"
        )
        port = config and (
            config["DB_PORT"] if type(config.get("DB_PORT")) in (str, int) else 5432
        )
        result.append(
            {
                "config_id": config_id,
                "status": status,
                "object_id": upload and upload["object_id"],
                "db_address": config
                and f"{config['DB_HOST'].split(':')[0]}:{port}/{config['DB_NAME']}",
                "target_table": config and option(config, "DB_TABLE", "etl_output"),
                "rows_to_load": len(sheet.rows) if status == "ready" else 0,
            }
        )
    return result


def csv_load_by_config(tables: Tables) -> list[Row]:
    targets, target_columns = {}, defaultdict(set)
    for config_id, config, _, sheet in resolve_requested_loads(tables):
        if not sheet or sheet.fault or not sheet.rows:
            continue
        key = (config["DB_NAME"], option(config, "DB_TABLE", "etl_output"))
        source_columns = set(column_names(sheet.header))
        if key not in targets:
            target_columns[key] = source_columns | {"ingestion_timestamp"}
            counts = {
                "n_columns": len(target_columns[key]),
                "n_loads": 0,
                "n_refused": 0,
                "n_rows": 0,
            }
            targets[key] = {
                "db_name": key[0],
                "db_table": key[1],
                "created_by": config_id,
                **counts,
            }
        if source_columns <= target_columns[key]:
            targets[key]["n_loads"] += 1
            targets[key]["n_rows"] += len(sheet.rows)
        else:
            targets[key]["n_refused"] += 1
    return list(targets.values())


def csv_resent_uploads(tables: Tables) -> list[Row]:
    original_ids, result = {}, []
    for upload, sheet in get_readable_uploads(tables):
        columns = sorted(
            zip(
                column_names(sheet.header),
                map(sheet.stripped, range(len(sheet.header))),
            )
        )
        row_counts = Counter(zip(*[cells for _, cells in columns]))
        dedup_key = (
            upload["bucket"],
            tuple(name for name, _ in columns),
            frozenset(row_counts.items()),
        )
        original_id = original_ids.setdefault(dedup_key, upload["object_id"])
        if sheet.rows and original_id != upload["object_id"]:
            metadata = {
                name: upload[name]
                for name in ("object_id", "bucket", "object_key", "uploaded_at")
            }
            result.append(
                {
                    **metadata,
                    "original_object_id": original_id,
                    "n_rows": len(sheet.rows),
                }
            )
    return result


def large_multiline_csv_load(tables: Tables) -> list[Row]:
    content_by_file, result = defaultdict(str), []
    for block in sorted(tables.rows("csv_blocks"), key=lambda block: block["block_id"]):
        content_by_file[block["file_id"]] += block["content"]
    for file_id, sheet in (
        (file_id, parse_csv(content)) for file_id, content in content_by_file.items()
    ):
        if validate_sheet(sheet)[0] is None:
            columns = {
                normal(name): sheet.stripped(column_no)
                for column_no, name in enumerate(sheet.header)
            }
            for i in range(len(sheet.rows)):
                row = {
                    name: (
                        try_cast(columns[name][i], COLUMN_TYPES.get(name))
                        if name in columns
                        else None
                    )
                    for name in COLUMNS
                }
                result.append(
                    {
                        "file_id": file_id,
                        "row_no": i + 1,
                        **row,
                        "ingestion_timestamp": INGESTION_TIMESTAMP,
                    }
                )
    return result
