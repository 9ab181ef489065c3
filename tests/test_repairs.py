"""Tests for sheet repair and column and category suggestions, using synthetic or deliberately corrupted data."""

import csv
import io
import random

import pytest

from shelfline.plans import catalog, sheets
from shelfline.plans.sheets.mapping import suggest_columns
from shelfline.plans.sheets.recovery import load_recovered
from shelfline.plans.sheets.repair import repair_sheets
from shelfline.sources.tables import read_table
from shelfline.storage.store import Store
from tests.support import plain_sheets
from tests.support.tables import Tables, collect_rows, collect_tuples

HEADER = "SKU,Item Name,Unit Price,Quantity\n"


def make_uploads_df(spark, contents):
    return spark.createDataFrame(
        list(enumerate(contents)), "object_id bigint, content string"
    )


def to_csv_text(header, rows, delimiter=","):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows([header, *rows])
    return buffer.getvalue()


@pytest.fixture(scope="module")
def sound_sheets(tables):
    """Return the valid sample sheets with at least four columns and five rows."""
    candidates = [
        sheet
        for _, sheet in plain_sheets.get_readable_uploads(tables)
        if len(sheet.header) > 3 and len(sheet.rows) > 4
    ]
    return [
        sheet for sheet in candidates if plain_sheets.validate_sheet(sheet)[0] is None
    ]


def test_each_corruption_type_is_repaired_and_reported(spark):
    contents = [
        HEADER + "OK,sound,1.5,1\n",
        'SKU;Item Name;Unit Price;Quantity\nA,1;"semi;colon";2,50;3\n',
        HEADER + 'B,"never closed\nC,next,4,5\n',
        HEADER + "D,bolts, large,6,7\nE,nuts,8,25,9\nF,pins,1,2,,\nG,clips,x,3,more\n",
        HEADER + 'H,"two\nlines",1,2,more\n',
        HEADER + 'I,"open,1,2\nJ,"a, b",3,4\n',
        HEADER + 'K,open,1,"2\nL,swallowed,3,4\nM,pipe 12",5,6\n',
    ]
    columns = [
        "sku",
        "item_name",
        "unit_price",
        "quantity",
        "repairs",
        "rejected_for",
        "left_over",
    ]
    assert collect_tuples(
        repair_sheets(make_uploads_df(spark, contents))
        .orderBy("object_id", "row_no")
        .select(*columns)
    ) == [
        ("A,1", "semi;colon", 2.5, 3, "separator,decimal_comma", None, None),
        ("B", "never closed", None, None, "closed_quote", None, None),
        ("C", "next", 4.0, 5, None, None, None),
        ("D", "bolts, large", 6.0, 7, "joined_cells", None, None),
        ("E", "nuts", 8.25, 9, "joined_cells,decimal_comma", None, None),
        ("F", "pins", 1.0, 2, "cut_surplus", None, None),
        ("G", "clips", None, 3, "cut_surplus", "unit_price", "x,more"),
        ("H", "two\nlines", 1.0, 2, "cut_surplus", None, "more"),
        ("I", "open,1,2", None, None, "closed_quote", None, None),
        ("J", "a, b", 3.0, 4, None, None, None),
        ("K", "open", 1.0, 2, "closed_quote", None, None),
        ("L", "swallowed", 3.0, 4, None, None, None),
        ("M", 'pipe 12"', 5.0, 6, None, None, None),
    ]


def test_sheets_with_alternate_delimiters_round_trip(spark, sound_sheets):
    contents = [
        to_csv_text(sheet.header, sheet.rows, ";\t|"[n % 3])
        for n, sheet in enumerate(sound_sheets)
    ]
    repaired_df = repair_sheets(make_uploads_df(spark, contents)).orderBy(
        "object_id", "row_no"
    )
    expected = [row for sheet in sound_sheets for row in plain_sheets.cast_rows(sheet)]
    assert collect_rows(repaired_df.select(*plain_sheets.COLUMNS)) == expected


def test_masked_headers_are_inferred_from_column_values(spark, tables, sound_sheets):
    rng, contents, expected = random.Random(2), [], {}
    for object_id, sheet in enumerate(sound_sheets):
        col_index = rng.randrange(len(sheet.header))
        if any(sheet.stripped(col_index)):
            expected[object_id] = plain_sheets.normal(sheet.header[col_index])
        contents.append(
            to_csv_text(
                [
                    *sheet.header[:col_index],
                    f"x{object_id}",
                    *sheet.header[col_index + 1 :],
                ],
                sheet.rows,
            )
        )
    suggestions_df = suggest_columns(
        make_uploads_df(spark, contents), read_table(spark, tables.path, "loaded_stock")
    )
    suggestions = {
        row["object_id"]: row["suggested_column"]
        for row in collect_rows(suggestions_df)
    }
    assert len(expected) > 50
    assert sum(
        suggestions[object_id] == name for object_id, name in expected.items()
    ) >= 0.8 * len(expected)
    assert sum(
        suggestions[object_id] not in (name, None)
        for object_id, name in expected.items()
    ) <= 0.05 * len(expected)


def test_column_is_not_suggested_twice_or_when_already_present(spark, tables):
    unsplit_header = "sku;item_name;warehouse;unit_price;counted_on"
    contents = [
        "sku,Qty,Amount\nA,3,4\n",
        "sku,quantity,Qty 2\nA,3,4\n",
        f"{unsplit_header}\nA;b;c;1;d\n",
    ]
    suggestions_df = suggest_columns(
        make_uploads_df(spark, contents), read_table(spark, tables.path, "loaded_stock")
    )
    suggestions = dict(
        collect_tuples(suggestions_df.select("header", "suggested_column"))
    )
    assert suggestions == {
        "Qty": "quantity",
        "Amount": None,
        "Qty 2": None,
        unsplit_header: None,
    }


def test_rejected_sheet_recovery_is_all_or_nothing(spark, tables, tmp_path):
    contents = [
        HEADER + "OK,accepted,1,1\n",
        "SKU,Qty,Pallet\nA,3,p-1\nB,4,\n",
        "SKU;Unit Price\nC;2,50\n",
        HEADER + "D,fine,1,1\nE,misfit,1,many\n",
        HEADER + 'F,fine,1,1\nG,"breaks o',
        "Colour\nred\n",
        None,
    ]
    store = Store(spark, str(tmp_path))
    load_recovered(
        make_uploads_df(spark, contents),
        read_table(spark, tables.path, "loaded_stock"),
        store,
    )
    assert sorted(collect_tuples(store.read("objects"))) == [
        (1, "bad_header", 2, 2, 0, True),
        (2, "long_row", 1, 1, 0, True),
        (3, "bad_value", 2, 0, 1, False),
        (4, "open_quote", 2, 1, 1, False),
        (5, "bad_header", 1, 0, 0, False),
        (6, "no_header", 0, 0, 0, False),
    ]
    assert sorted(
        collect_tuples(
            store.read("stock").select(
                "sku", "unit_price", "quantity", "repairs", "left_over"
            )
        )
    ) == [
        ("A", None, 3, "mapped_header", "p-1"),
        ("B", None, 4, "mapped_header", None),
        ("C", 2.5, None, "separator,decimal_comma", None),
    ]


def test_most_quarantined_sample_sheets_are_recovered(spark, tables, sample_dir):
    sample = Tables(sample_dir, tables.names)
    report = collect_rows(sheets.csv_load_recovered(spark, sample.path))
    quarantine_reasons = {
        row["object_id"]: row["reason"]
        for row in plain_sheets.csv_object_quarantine(sample)
    }
    assert {row["object_id"]: row["reason"] for row in report} == quarantine_reasons
    assert sum(row["is_recovered"] for row in report) > len(quarantine_reasons) / 2


def test_category_variants_map_to_most_frequent_spelling(spark, tables, tmp_path):
    spellings = [
        *["Größe XL"] * 2,
        "GRÖSSE XL",
        "grosse-xl",
        " größe xl ",
        "toys\u200b",
        "toys",
        "toy",
        "文具",
        None,
    ]
    base_record = tables.rows("product_records")[0]
    rows_by_table = {
        "product_records": [{**base_record, "category": text} for text in spellings],
        "legacy_products": [],
    }
    suggestions_df = catalog.category_merge_suggestions(
        spark, tables.replaced(rows_by_table, tmp_path).path
    )
    expected = [
        ("grosse-xl", 1, "größe xl"),
        ("grösse xl", 1, "größe xl"),
        ("toys\u200b", 1, "toys"),
    ]
    assert sorted(collect_tuples(suggestions_df)) == expected


def test_categories_with_different_numbers_or_symbols_are_not_merged(
    spark, tables, tmp_path
):
    spellings = [
        "tv 5.5 in",
        "tv 55 in",
        "age 1-2",
        "age 12",
        "c#",
        "c",
        "size 5",
        "size 5",
        "size-5.",
        ".5",
        "5",
    ]
    base_record = tables.rows("product_records")[0]
    rows_by_table = {
        "product_records": [{**base_record, "category": text} for text in spellings],
        "legacy_products": [],
    }
    suggestions_df = catalog.category_merge_suggestions(
        spark, tables.replaced(rows_by_table, tmp_path).path
    )
    assert collect_tuples(suggestions_df) == [("size-5.", 1, "size 5")]
