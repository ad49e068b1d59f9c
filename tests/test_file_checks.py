"""Tests that each file is read by its own schema and invalid files are named. Faults are synthetic."""

from __future__ import annotations

import gzip
from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from ebbtide import cli
from ebbtide.jobs.train import train
from ebbtide.sources import incremental, inspection
from ebbtide.sources.inspection import FileValidationError, inspect_files, list_files
from ebbtide.sources.intake import FileIngest
from ebbtide.sources.schemas import CUSTOMERS, DELIVERED_ORDERS, ORDERS, PRODUCTS
from ebbtide.sources.tables import read_table
from ebbtide.streaming.aggregates import CustomerState
from ebbtide.streaming.files import read_file_stream
from tests.support import (
    make_arrow_table,
    collect_by_key,
    day,
    make_orders_df,
    write_files,
    write_table,
)

HEADER = ",".join(PRODUCTS.columns)

VALID_CSV_FILES = {
    "declared.csv": f"{HEADER}\n1,books,1.5,low\n",
    "reversed [é] 100%.csv": "margin_group,base_price,product_type,product_id\nhigh,2.5,toys,2\n",
    "nested/extra.csv": 'note,"product_id",product_type,base_price,margin_group\n"a,b",3,,,\n',
    "no header.csv": "4,sports,4.5,low\n",
    "only a header.csv": f"{HEADER}\n",
    "empty.csv": "",
}
VALID_ROWS = [
    (1, "books", 1.5, "low"),
    (2, "toys", 2.5, "high"),
    (3, None, None, None),
    (4, "sports", 4.5, "low"),
]


def orders(*ids, **types):
    """Build an Arrow table of orders for customer 7, overriding column types with ``types``."""
    defaults = {
        "customer_id": 7,
        "order_date": day(0),
        "quantity": 2,
        "loaded_at": day(1),
    }
    table = make_arrow_table(
        DELIVERED_ORDERS, [{"order_id": order_id, **defaults} for order_id in ids]
    )
    return table.cast(
        pa.schema(
            {field.name: types.get(field.name, field.type) for field in table.schema}
        )
    )


def reverse_columns(table):
    return table.select(table.column_names[::-1])


def collect_by_file_name(files_df):
    return {
        url.rpartition("/")[2]: row
        for url, row in collect_by_key(files_df, "source_file").items()
    }


@pytest.fixture(params=["in tasks", "through the session"])
def either_route(request, monkeypatch):
    monkeypatch.setattr(
        inspection, "FEW_FILES", 0 if request.param == "in tasks" else 1000
    )


def test_each_parquet_file_is_validated_from_its_footer(spark, tmp_path, either_route):
    cases = {
        "sound": (orders(1, 2), None),
        "reordered": (reverse_columns(orders(1)).append_column("note", [[[1]]]), None),
        "millis": (orders(1, order_date=pa.timestamp("ms")), None),
        "lacking": (
            orders(1).drop_columns("order_date"),
            ("missing_column", "order_date"),
        ),
        "cased": (
            orders(1).rename_columns({"price": "Price"}),
            ("missing_column", "price"),
        ),
        "twice": (
            orders(1).append_column("price", [[1.0]]),
            ("repeated_column", "price"),
        ),
        "text": (orders(1, quantity=pa.string()), ("wrong_type", "quantity")),
        "unsigned": (orders(1, quantity=pa.uint64()), ("wrong_type", "quantity")),
        "zoned": (
            orders(1, order_date=pa.timestamp("us", "UTC")),
            ("wrong_type", "order_date"),
        ),
        "nanos": (
            orders(1, order_date=pa.timestamp("ns")),
            ("wrong_type", "order_date"),
        ),
        "cut": (b"PAR1 and no more", ("unreadable_file", None)),
        "garbled": (b"PAR1garbage\x07\0\0\0PAR1", ("unreadable_file", None)),
    }
    input_dir = write_files(
        tmp_path, {name: content for name, (content, _) in cases.items()}
    )
    files = inspect_files(spark, list_files(spark, input_dir), ORDERS, "parquet")
    files_by_name = {file.url.rpartition("/")[2]: file for file in files}
    assert {
        name: file.fault and file.fault[:2] for name, file in files_by_name.items()
    } == {name: fault for name, (_, fault) in cases.items()}
    assert (files_by_name["sound"].n_rows, files_by_name["text"].n_rows) == (2, 1)


def test_large_file_sets_are_inspected_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inspection, "_describe_through_session", None)
    files = {f"{order_id:03d}.parquet": orders(order_id) for order_id in range(300)}
    write_files(tmp_path / "shop_orders.parquet", files)
    assert read_table(spark, str(tmp_path), ORDERS).count() == 300
    write_files(
        tmp_path / "shop_orders.parquet",
        {"217.parquet": orders(1).drop_columns("price")},
    )
    with pytest.raises(
        FileValidationError, match=r"217.parquet lacks the columns \['price'\]"
    ):
        read_table(spark, str(tmp_path), ORDERS)


@pytest.mark.parametrize(
    "name", ["products.csv", "shop_products"], ids=["raw", "exported"]
)
def test_csv_column_order_can_differ_per_file(spark, tmp_path, either_route, name):
    bom_csv = "\ufeffproduct_type,product_id,base_price,margin_group\nz,5,,\n"
    write_files(
        tmp_path / name,
        VALID_CSV_FILES | {"packed.csv.gz": gzip.compress(bom_csv.encode())},
    )
    rows = sorted(read_table(spark, str(tmp_path), PRODUCTS).collect())
    assert rows == [*VALID_ROWS, (5, "z", None, None)]

    write_files(
        tmp_path / name,
        {"z.csv": f"{HEADER.replace('base_price', 'price')}\n6,a,1.0,b"},
    )
    with pytest.raises(
        FileValidationError, match=r"z.csv lacks the columns \['base_price'\]"
    ):
        read_table(spark, str(tmp_path), PRODUCTS)


def test_concatenated_raw_csv_with_mismatched_headers_is_rejected(spark, tmp_path):
    write_files(tmp_path, {"products.csv": VALID_CSV_FILES["declared.csv"] * 2})
    assert read_table(spark, str(tmp_path), PRODUCTS).count() == 2
    reordered_csv = "product_id,margin_group,base_price,product_type\n2,low,1.0,toys\n"
    write_files(
        tmp_path, {"products.csv": VALID_CSV_FILES["declared.csv"] + reordered_csv}
    )
    with pytest.raises(ValueError, match="products.csv has a second header"):
        read_table(spark, str(tmp_path), PRODUCTS)


def test_partition_columns_satisfy_schema_validation(spark, tmp_path):
    orders_df = make_orders_df(spark, [(1, day(0), 5.0), (2, day(1), 6.0)])
    orders_df.write.partitionBy("customer_id").parquet(
        str(tmp_path / "shop_orders.parquet")
    )
    assert sorted(collect_by_key(read_table(spark, str(tmp_path), ORDERS))) == [1, 2]


@pytest.mark.parametrize("job", [train])
def test_jobs_reject_input_when_second_file_is_invalid(spark, tmp_path, job):
    files = {"a.parquet": orders(1), "b.parquet": orders(2).drop_columns("order_date")}
    write_files(tmp_path / "shop_orders.parquet", files)
    write_table(tmp_path, CUSTOMERS, [])
    with pytest.raises(
        FileValidationError, match=r"b.parquet lacks the columns \['order_date'\]"
    ):
        job(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_stream_fails_on_invalid_file_and_resumes_after_fix(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {"a.parquet": orders(1)})
    job = CustomerState(spark, str(tmp_path))
    query = job.start(
        read_file_stream(spark, input_dir, DELIVERED_ORDERS), every="1 second"
    )
    query.processAllAvailable()
    write_files(tmp_path, {"b.parquet": orders(2, 3).drop_columns("order_date")})
    (tmp_path / "b.parquet").rename(tmp_path / "inbox" / "b.parquet")
    with pytest.raises(StreamingQueryException, match="b.parquet lacks the columns"):
        query.awaitTermination(60)
    assert job.read().first().frequency == 1

    write_files(tmp_path / "inbox", {"b.parquet": reverse_columns(orders(2, 3))})
    job.start(read_file_stream(spark, input_dir, DELIVERED_ORDERS)).awaitTermination()
    assert job.read().first().frequency == 3


def test_ingest_loads_valid_csv_rows_and_reports_all_rejected_lines(spark, tmp_path):
    invalid_files = {
        "partly.csv": f"{HEADER}\n5,a,two,b\n\n6,a,1.0,b\n6,a,1.0,b\n",
        "lacking.csv": "product_id,base_price\n7,1.0\n8,2.0\n",
        "joined.csv": f"{HEADER}\n9,a,1.0,b\nproduct_id,margin_group,base_price,product_type\n",
    }
    ingest = FileIngest(spark, str(tmp_path / "store"), PRODUCTS)
    assert ingest.read().count() == ingest.files().count() == 0
    ingest.load(write_files(tmp_path / "in", VALID_CSV_FILES | invalid_files), "csv")

    loaded_rows = sorted(ingest.read().collect())
    assert [row[:4] for row in loaded_rows] == [*VALID_ROWS, *[(6, "a", 1.0, "b")] * 2]
    assert loaded_rows[0].source_file.endswith("/declared.csv")
    audit_columns = [
        "source_file",
        "problem",
        "problem_column",
        "rows_loaded",
        "rows_set_aside",
    ]
    files = collect_by_file_name(ingest.files().select(audit_columns))
    assert [files[name][1:] for name in invalid_files] == [
        (None, None, 2, 1),
        ("missing_column", "product_type", 0, 2),
        ("second_header", None, 0, 2),
    ]
    assert sum(file.rows_loaded for file in files.values()) == len(loaded_rows)
    assert collect_by_file_name(ingest.lines_set_aside())["partly.csv"][1:] == (
        "5,a,two,b",
        "unreadable base_price",
    )


def test_ingest_reads_only_new_or_changed_files_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def run_ingest(**files):
        input_dir = write_files(tmp_path / "in", files)
        cli.main(f"intake orders --input {input_dir} --output {tmp_path}".split())

    def read_order_ids():
        return sorted(
            row.order_id for row in read_table(spark, str(tmp_path), ORDERS).collect()
        )

    ingest = FileIngest(spark, str(tmp_path / "shop_orders.intake"), ORDERS)
    eager_compaction_table = partial(incremental.AppendedTable, merge_width=2)
    monkeypatch.setattr("ebbtide.sources.intake.AppendedTable", eager_compaction_table)
    run_ingest(
        a=orders(1, 1),
        b=orders(2, 3, quantity=pa.string()),
        c=reverse_columns(orders(4)),
    )
    run_ingest()
    assert read_order_ids() == [1, 1, 4]
    assert collect_by_file_name(ingest.files())["b"].rows_set_aside == 2

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(incremental, "write_text", None)
        run_ingest(b=orders(2, 3), c=orders(5, 6), d=orders(7))
    assert read_order_ids() == [1, 1, 4]
    run_ingest()
    assert read_order_ids() == [1, 1, 2, 3, 5, 6, 7]

    run_ingest(d=b"cut short")
    assert read_order_ids() == [1, 1, 2, 3, 5, 6, 7]
    files = collect_by_file_name(ingest.files())
    assert [files[name].load_no for name in "abcd"] == [1, 2, 2, 3]
    assert files["d"].problem == "unreadable_file"
