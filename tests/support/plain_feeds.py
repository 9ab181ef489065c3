"""Pure-Python reference implementations of the feed jobs, processing decoded JSON one run at a time."""

import itertools
import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from tests.support.plain_sheets import (
    get_first_match,
    option,
    format_utc_timestamp,
    parse_config,
)
from tests.support.tables import Row, Tables

JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
}
# Fields excluded from the catalog export.
DROPPED_FIELDS = (
    "thumbnail",
    "images",
    "image",
    "reviews",
    "meta",
    "dimensions",
    "tags",
    "warrantyInformation",
    "shippingInformation",
    "returnPolicy",
    "availabilityStatus",
    "minimumOrderQuantity",
    "sku",
    "weight",
)
DERIVED_COLUMNS = ("price_tier", "rating_label", "ingestion_timestamp")


def decode(body: str | None) -> object:
    """Parse the body as strict JSON, raising ``ValueError`` if it is invalid."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    return json.loads(body or "", parse_constant=reject_constant)


@dataclass
class Page:
    row: Row
    shape: str = "error"
    records: list[dict] | None = None
    total: int | None = None

    @classmethod
    def of(cls, row: Row) -> "Page":
        try:
            payload = decode(row["body"])
        except ValueError:
            return cls(row)
        is_envelope = isinstance(payload, dict)
        records = payload.get("products") if is_envelope else payload
        has_records = isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        )
        if row["http_status"] is None or row["http_status"] >= 400 or not has_records:
            return cls(row)
        if is_envelope:
            return cls(row, "envelope", records, as_bigint(payload.get("total")))
        return cls(row, "array", records)


@dataclass
class Run:
    feed_id: int
    started_at: datetime
    pages: list[Page]

    @property
    def key(self) -> Row:
        return {"feed_id": self.feed_id, "started_at": self.started_at}

    @property
    def is_good(self) -> bool:
        return all(page.records is not None for page in self.pages)

    @property
    def records(self) -> list[dict]:
        return [record for page in self.pages for record in page.records or []]

    @property
    def total(self) -> int | None:
        return max(
            (page.total for page in self.pages if page.total is not None), default=None
        )

    @property
    def status(self) -> str:
        if not self.is_good:
            return "bad_response"
        if not self.records:
            return "no_records"
        keys = {key for record in self.records for key in record}
        return "ok" if {"price", "category", "rating"} <= keys else "missing_column"


def pages(tables: Tables) -> list[Page]:
    return [Page.of(row) for row in tables.rows("api_responses")]


def build_runs(tables: Tables) -> list[Run]:
    sort_columns = ("feed_id", "started_at", "page_no", "response_id")
    sorted_pages = sorted(
        pages(tables), key=lambda page: [page.row[name] for name in sort_columns]
    )
    groups = itertools.groupby(
        sorted_pages, lambda page: (page.row["feed_id"], page.row["started_at"])
    )
    return [Run(*key, list(group)) for key, group in groups]


def group_by_feed(runs: list[Run]) -> Iterator[list[Run]]:
    return (
        list(group) for _, group in itertools.groupby(runs, lambda run: run.feed_id)
    )


def as_bigint(value: object) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def as_double(value: object) -> float | None:
    return float(value) if type(value) in (int, float) else None


def text(value: object) -> str | None:
    return value if isinstance(value, str) else None


def flatten_record(record: dict, prefix: str = "") -> dict[str, object]:
    flattened = {}
    for key, value in record.items():
        flattened.update(
            flatten_record(value, f"{prefix}{key}.")
            if isinstance(value, dict)
            else {prefix + key: value}
        )
    return flattened


def curate_record(record: dict, batch_records: list[dict]) -> Row | None:
    rating = record["rating"] if isinstance(record.get("rating"), dict) else {}
    has_flat_rating = any(
        as_double(other.get("rating")) is not None for other in batch_records
    )
    price = as_double(record.get("price"))
    category = text(record.get("category"))
    rate = as_double(record.get("rating") if has_flat_rating else rating.get("rate"))
    if None in (price, category, rate):
        return None
    stock = as_bigint(record.get("stock"))
    return {
        "product_id": as_bigint(record.get("id")),
        "title": text(record.get("title")),
        "price": price,
        "category": category.strip().lower(),
        "rating_rate": rate,
        "rating_count": as_bigint(rating.get("count")) if stock is None else stock,
        "price_tier": (
            "budget" if price < 20 else "premium" if price > 100 else "mid-range"
        ),
        "rating_label": "high" if rate >= 4 else "medium" if rate >= 3 else "low",
    }


def curate_valid_records(
    records: list[dict], batch_records: list[dict]
) -> list[tuple[int, Row]]:
    return [
        (record_no, row)
        for record_no, record in enumerate(records)
        if (row := curate_record(record, batch_records))
    ]


def get_published_runs(tables: Tables) -> list[Run]:
    return [
        feed_runs[-1]
        for feed_runs in group_by_feed(
            [run for run in build_runs(tables) if run.status == "ok"]
        )
    ]


def catalog_export_job(tables: Tables) -> list[Row]:
    return [
        {
            "feed_id": run.feed_id,
            "position": position,
            **row,
            "ingestion_timestamp": format_utc_timestamp(run.started_at),
        }
        for run in get_published_runs(tables)
        for position, (_, row) in enumerate(
            curate_valid_records(run.records, run.records), 1
        )
    ]


def catalog_export_run_report(tables: Tables) -> list[Row]:
    required_keys = ("API_URL", "OUTPUT_BUCKET_NAME")
    configs = {
        row["feed_id"]: parse_config(row["body"], required_keys)
        for row in tables.rows("export_configs")
    }
    result = []
    for run in build_runs(tables):
        config = configs.get(run.feed_id)
        status = run.status if config else "bad_config"
        prefix = config and option(
            config, "OUTPUT_PREFIX", "products/processed"
        ).rstrip("/")
        file_name = config and option(config, "OUTPUT_FILE_NAME", "catalog.csv")
        result.append(
            {
                **run.key,
                "status": status,
                "destination": config
                and f"s3://{config['OUTPUT_BUCKET_NAME']}/{prefix}/{file_name}",
                "rows_in": len(run.records) if status == "ok" else None,
                "rows_out": (
                    len(curate_valid_records(run.records, run.records))
                    if status == "ok"
                    else None
                ),
            }
        )
    return result


def catalog_backfill_restart(tables: Tables) -> list[Row]:
    return [
        {
            "response_id": page.row["response_id"],
            "record_no": record_no,
            **run.key,
            "night": run.started_at.date(),
            **{
                name: value
                for name, value in row.items()
                if name not in ("title", "rating_count")
            },
        }
        for run in build_runs(tables)
        if run.is_good
        for page in run.pages
        for record_no, row in curate_valid_records(page.records, run.records)
    ]


def stream_catalog_curation(tables: Tables) -> list[Row]:
    return [
        {
            "response_id": page.row["response_id"],
            "record_no": record_no,
            "feed_id": page.row["feed_id"],
            "night": page.row["started_at"].date(),
            **row,
        }
        for page in pages(tables)
        for record_no, row in curate_valid_records(page.records or [], page.records)
    ]


def unwrap_responses(tables: Tables) -> list[Row]:
    """Return one row per record or failed response, with ``record`` serialized as normalized JSON."""
    columns = ("response_id", "record_no", "shape", "product_id", "n_fields", "record")
    result = []
    for page in pages(tables):
        record_rows = [
            (
                record_no,
                page.shape,
                as_bigint(record.get("id")),
                len(record),
                json.dumps(record),
            )
            for record_no, record in enumerate(page.records or [])
        ]
        for values in (
            [(-1, "error", None, None, None)] if page.records is None else record_rows
        ):
            result.append(dict(zip(columns, (page.row["response_id"], *values))))
    return result


def flatten_json_records(tables: Tables) -> list[Row]:
    return [
        {
            "response_id": page.row["response_id"],
            "record_no": record_no,
            "path": path,
            "kind": JSON_TYPE_NAMES[type(value)],
            "text_value": json.dumps(value) if isinstance(value, bool) else text(value),
            "number_value": as_double(value),
            "n_items": len(value) if isinstance(value, list) else None,
        }
        for page in pages(tables)
        for record_no, record in enumerate(page.records or [])
        for path, value in flatten_record(record).items()
    ]


def get_column_source_paths(run: Run) -> dict[str, str]:
    """Map each export column produced by a run's records to its source JSON path."""
    all_paths = {path for record in run.records for path in flatten_record(record)}
    paths = []
    for record in run.records:
        flattened = flatten_record(record)
        top_level_paths = [
            key for key, value in record.items() if not isinstance(value, dict)
        ]
        for path in [*top_level_paths, *flattened]:
            is_null_struct = flattened[path] is None and any(
                other.startswith(path + ".") for other in all_paths
            )
            if not is_null_struct and path not in paths:
                paths.append(path)
    renames = {"id": "product_id", "stock": "rating_count"}
    if "rating" in paths:
        renames["rating"] = "rating_rate"
    else:
        renames |= {"rating.rate": "rating_rate", "rating.count": "rating_count"}
    source_paths = {}
    for path in paths:
        name = renames.get(path, path)
        source_paths[f"{name}_1" if name in source_paths else name] = path
    return {
        name: path for name, path in source_paths.items() if name not in DROPPED_FIELDS
    }


def catalog_output_columns(tables: Tables) -> list[Row]:
    return [
        {**run.key, "position": position, "column_name": name}
        for run in build_runs(tables)
        if run.is_good
        and {"price", "category", "rating_rate"}
        <= set(source_paths := get_column_source_paths(run))
        for position, name in enumerate(
            dict.fromkeys([*source_paths, *DERIVED_COLUMNS]), 1
        )
    ]


def feed_schema_profile(tables: Tables) -> list[Row]:
    result = []
    for feed_runs in group_by_feed(build_runs(tables)):
        records, type_counts = [
            record for run in feed_runs for record in run.records
        ], defaultdict(Counter)
        for record in records:
            for path, value in flatten_record(record).items():
                type_counts[path][JSON_TYPE_NAMES[type(value)]] += 1
        result += [
            {
                "feed_id": feed_runs[0].feed_id,
                "path": path,
                **{
                    f"n_{json_type}": counts[json_type]
                    for json_type in ("null", "boolean", "number", "string", "array")
                },
                "n_absent": len(records) - counts.total(),
                "mixed": len(set(counts) - {"null"}) > 1,
            }
            for path, counts in type_counts.items()
        ]
    return result


def feed_schema_drift(tables: Tables) -> list[Row]:
    def infer_schema(run: Run) -> dict[str, str]:
        types_by_path = defaultdict(set)
        for record in run.records:
            for path, value in flatten_record(record).items():
                if value is not None:
                    types_by_path[path].add(JSON_TYPE_NAMES[type(value)])
        return {
            path: ",".join(sorted(json_types))
            for path, json_types in types_by_path.items()
        }

    return [
        {
            **current_run.key,
            "path": path,
            "change": (
                "added"
                if path not in old_schema
                else "removed" if path not in new_schema else "retyped"
            ),
            "old_types": old_schema.get(path),
            "new_types": new_schema.get(path),
        }
        for feed_runs in group_by_feed(
            [run for run in build_runs(tables) if run.is_good and run.records]
        )
        for previous_run, current_run in itertools.pairwise(feed_runs)
        for old_schema, new_schema in [
            (infer_schema(previous_run), infer_schema(current_run))
        ]
        for path in {*old_schema, *new_schema}
        if old_schema.get(path) != new_schema.get(path)
    ]


def paging_audit(tables: Tables) -> list[Row]:
    result = []
    for run in build_runs(tables):
        ids = [
            record["id"]
            for record in run.records
            if as_bigint(record.get("id")) is not None
        ]
        page_numbers = {page.row["page_no"] for page in run.pages}
        n_duplicates = len(ids) - len(set(ids))
        result.append(
            {
                **run.key,
                "n_responses": len(run.pages),
                "n_bad": sum(page.records is None for page in run.pages),
                "n_lost_pages": len(set(range(max(page_numbers) + 1)) - page_numbers),
                "n_records": len(run.records),
                "n_ids": len(set(ids)),
                "n_repeats": n_duplicates,
                "stated_total": run.total,
                "shortfall": (
                    None
                    if run.total is None
                    else run.total - len(run.records) + n_duplicates
                ),
            }
        )
    return result


def feed_outages(tables: Tables) -> list[Row]:
    result = []
    for runs in group_by_feed(build_runs(tables)):
        for failed, group in itertools.groupby(
            range(len(runs)), lambda i: not (runs[i].is_good and runs[i].records)
        ):
            indices = list(group)
            if failed:
                result.append(
                    {
                        "feed_id": runs[0].feed_id,
                        "first_failed_at": runs[indices[0]].started_at,
                        "last_failed_at": runs[indices[-1]].started_at,
                        "n_runs": len(indices),
                        "last_good_at": (
                            runs[indices[0] - 1].started_at if indices[0] else None
                        ),
                        "recovered_at": (
                            runs[indices[-1] + 1].started_at
                            if indices[-1] + 1 < len(runs)
                            else None
                        ),
                    }
                )
    return result


def stream_run_completion(tables: Tables) -> list[Row]:
    result = []
    for run in build_runs(tables):
        n_records, total = len(run.records), run.total
        conditions = {
            "failed": not run.is_good,
            "unknown": total is None,
            "empty": not n_records,
        }
        status = get_first_match(
            {**conditions, "short": total is not None and n_records < total}, "complete"
        )
        fetch_times = [
            page.row["fetched_at"] for page in run.pages if status == "complete"
        ]
        completion_times = [
            t
            for t in fetch_times
            if sum(len(p.records) for p in run.pages if p.row["fetched_at"] <= t)
            >= total
        ]
        outcome = {
            "status": status,
            "completed_at": min(completion_times, default=None),
        }
        result.append(
            {**run.key, "n_records": n_records, "stated_total": total, **outcome}
        )
    return result


def failed_pull_causes(tables: Tables) -> list[Row]:
    def classify_failure(row: Row) -> tuple[str, object]:
        if row["http_status"] is None or row["http_status"] >= 400:
            return "http_error" if row["http_status"] else "timeout", None
        try:
            body = decode(row["body"])
        except ValueError:
            return "not_json", None
        type_names = {**JSON_TYPE_NAMES, dict: "object"}
        if not isinstance(body, list) and not (
            isinstance(body, dict) and "products" in body
        ):
            return "wrong_shape", type_names[type(body)]
        items = body if isinstance(body, list) else body["products"]
        if not isinstance(items, list):
            return "products_not_array", type_names[type(items)]
        return (
            "record_not_object",
            [type_names[type(item)] for item in items if not isinstance(item, dict)][0],
        )

    result = []
    for run in build_runs(tables):
        if failures := [page.row for page in run.pages if page.records is None]:
            first_failure = {
                name: failures[0][name]
                for name in ("response_id", "page_no", "url", "http_status")
            }
            result.append(
                {
                    **run.key,
                    "n_bad": len(failures),
                    **first_failure,
                    **dict(zip(("cause", "found_type"), classify_failure(failures[0]))),
                }
            )
    return result
