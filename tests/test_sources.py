"""Tests for raw CSV parsing, CSV export, reports and shared storage."""

from __future__ import annotations

import math
from datetime import datetime
from types import SimpleNamespace

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from ebbtide import storage
from ebbtide.sources.csv_folders import read_csv, write_csv
from ebbtide.sources.reports import ReportStore
from ebbtide.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS
from ebbtide.sources.tables import read_table
from ebbtide.streaming.files import read_file_stream
from tests.support import assert_same_rows, collect_by_key, day, make_df, make_orders_df

# Synthetic malformed lines, mapped to their expected rejection reasons.
MALFORMED_LINES = {
    "1,books,5.0": "wrong field count",
    "1,books,5.0,low,extra": "wrong field count",
    '1,"books,5.0,low': "broken quoting",
    '1,"books"x,5.0,low': "broken quoting",
    '1,bo"oks,5.0,low': "broken quoting",
    '"",books,5.0,low': "missing product_id",
    "1.5,books,5.0,low": "unreadable product_id",
    " 1,books,5.0,low": "unreadable product_id",
    "\N{ARABIC-INDIC DIGIT THREE},books,5.0,low": "unreadable product_id",
    "9223372036854775808,books,5.0,low": "unreadable product_id",
    "1,books,$8.99,low": "unreadable base_price",
    '1,books,"12,50",low': "unreadable base_price",
    "1,books,NaN,low": "unreadable base_price",
    "1,books,1e999,low": "unreadable base_price",
    "1,books,5d,low": "unreadable base_price",
}


def test_raw_lines_are_parsed_or_quarantined_with_reason(spark, tmp_path, caplog):
    long_text = 'a""' * 20_000
    valid_lines = [
        '-2.0," a, ""b"" ","7.5",',
        f'9223372036854775807,"{long_text}",,""',
        "3,日本,.5, low",
    ]
    lines = [",".join(PRODUCTS.columns), *valid_lines, "", *MALFORMED_LINES]
    (tmp_path / "products.csv").write_bytes("\r\n".join(lines).encode())
    reports = ReportStore(spark, str(tmp_path / "reports"))
    with caplog.at_level("INFO", "ebbtide"):
        loaded_df = read_table(spark, str(tmp_path), PRODUCTS, reports)
    assert sorted(loaded_df.collect()) == [
        (-2, ' a, "b" ', 7.5, None),
        (3, "日本", 0.5, " low"),
        (2**63 - 1, 'a"' * 20_000, None, None),
    ]
    quarantined_rows = reports.load("shop_products_set_aside").collect()
    assert {row.line: row.reason for row in quarantined_rows} == MALFORMED_LINES
    assert {row.file_name for row in quarantined_rows} == {"products.csv"}
    assert f"3 rows loaded, {len(MALFORMED_LINES)} set aside" in caplog.text


def test_invalid_dates_become_null_without_dropping_records(spark, tmp_path):
    valid_dates = ["2020-02-29", "2021-03-14 02:30:00"]
    invalid_dates = ["2021-02-29", "2021-01-01 24:00:00", "2021-01-01 23:59:60"]
    unsupported_formats = [
        "2021-1-5",
        "05/17/2022",
        "2021-01-01T08:30:00",
        " 2021-01-01",
        "2021",
        "soon",
    ]
    dates = valid_dates + invalid_dates + unsupported_formats
    (tmp_path / "customers.csv").write_text(
        "\n".join(f"{n},{d},,,,," for n, d in enumerate(dates))
    )
    customers_by_id = collect_by_key(read_table(spark, str(tmp_path), CUSTOMERS))
    expected = [
        datetime.fromisoformat(text) if text in valid_dates else None for text in dates
    ]
    assert [customers_by_id[n].registration_date for n in range(len(dates))] == expected


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_orders"):
        read_table(spark, str(tmp_path), ORDERS)


@pytest.mark.parametrize("column", ["order_date", "total_value"])
def test_missing_column_raises(spark, tmp_path, column):
    path = str(tmp_path / "shop_orders.parquet")
    make_orders_df(spark, [(1, day(0), 5.0)]).withColumnRenamed(
        column, "x"
    ).write.parquet(path)
    with pytest.raises(ValueError, match=f"lacks the columns .'{column}'."):
        read_table(spark, str(tmp_path), ORDERS)
    with pytest.raises(ValueError, match=column):
        read_file_stream(spark, path, ORDERS)


special_char_text = st.text(
    ' ,"\\\n\r\t#\x00\N{BYTE ORDER MARK}a日😀', min_size=1, max_size=6
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@given(
    st.lists(
        st.tuples(special_char_text, st.floats(allow_nan=False), special_char_text),
        min_size=60,
    )
)
@example([('""', 1e-320, "\r"), ("null", -0.0, "\\N"), ("\r\n", math.inf, '"')])
def test_csv_export_round_trips(spark, values):
    products = make_df(
        spark, PRODUCTS.schema, [(n, *row) for n, row in enumerate(values)]
    )
    folder = storage.scratch_folder(spark, "test")
    write_csv(products, storage.join_path(folder, PRODUCTS.name), PRODUCTS)
    assert sorted(read_table(spark, folder, PRODUCTS).collect()) == sorted(
        products.collect()
    )


def test_csv_export_overwrites_previous_export(spark, tmp_path):
    for rows in ([(1, "a", 1.0, "b")] * 20, [(2, "", math.nan, None)]):
        write_csv(
            make_df(spark, PRODUCTS.schema, rows), str(tmp_path / "out"), PRODUCTS
        )
    assert read_csv(spark, str(tmp_path / "out"), PRODUCTS).collect() == [
        (2, None, None, None)
    ]


def test_csv_export_to_source_folder_loses_no_data(spark, tmp_path):
    folder = str(tmp_path / "my café")
    row = (1, "a", 1.0, "b")
    write_csv(make_df(spark, PRODUCTS.schema, [row]), folder, PRODUCTS)
    source_df = read_csv(spark, folder, PRODUCTS)
    write_csv(source_df.union(source_df), folder, PRODUCTS)
    assert source_df.collect() == [row]
    assert read_csv(spark, folder, PRODUCTS).collect() == [row, row]


def test_reports_round_trip(spark, tmp_path):
    schema = "name string, at timestamp_ntz, value double, size bigint, passed boolean"
    rows = [
        ('a "b"\n→', datetime(1969, 1, 1, 0, 0, 0, 1), 0.1 + 0.2, 2**63 - 1, True),
        ("", None, math.nan, 0, False),
        (None, None, None, None, None),
    ]
    report = make_df(spark, schema, rows)
    store = ReportStore(spark, str(tmp_path))
    store.save_all({"full": report, "empty": report.limit(0)})
    assert_same_rows(store.load("full"), report)
    assert store.audit("full", report) == ("full", True, 3, True)
    assert store.audit("empty", report) == ("empty", True, 0, False)


def test_load_returns_none_for_missing_or_incomplete_report(spark, tmp_path):
    spark.range(3).write.json(str(tmp_path / "unfinished"))
    store = ReportStore(spark, str(tmp_path))
    assert store.load("missing") is None
    assert store.load("unfinished") is None


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
