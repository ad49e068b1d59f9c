"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ebbtide.models.classifier import ChurnModel
from ebbtide.models.trees import BoostingParams
from ebbtide.sources.schemas import CUSTOMERS, DELIVERED_ORDERS, Table

# Disable partition coalescing and automatic broadcast joins so small inputs get large-data plans.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: float) -> datetime:
    """Return the timestamp ``number`` days after 2021-01-01."""
    return datetime(2021, 1, 1) + timedelta(days=number)


def make_arrow_table(table: Table, records: Iterable[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Missing fields are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def write_table(
    output_dir: Path, table: Table, records: Iterable[Mapping[str, object]]
) -> None:
    """Write the records as Parquet to the path the library's readers expect for ``table``."""
    pq.write_table(
        make_arrow_table(table, records), output_dir / f"{table.name}.parquet"
    )


def write_files(
    output_dir: Path, contents: Mapping[str, pa.Table | str | bytes]
) -> str:
    """Write each named file to ``output_dir``: tables as Parquet, text and bytes verbatim."""
    for name, content in contents.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, pa.Table):
            pq.write_table(content, output_dir / name)
        else:
            (output_dir / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
    return str(output_dir)


def make_recency_model(n_trees: int) -> ChurnModel:
    """Fit a model that predicts churn when recency exceeds 45 days."""
    recency = np.arange(200.0) % 100
    params = BoostingParams(n_trees, learning_rate=0.3)
    return ChurnModel(params.fit(recency[:, None], recency > 45, seed=0))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    table = Table("rows", dict(column.split() for column in schema.split(",")))
    records = [dict(zip(table.columns, row)) for row in rows]
    return spark.createDataFrame(make_arrow_table(table, records), schema)


def make_orders_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a raw orders DataFrame from ``(customer_id, order_date, total_value)`` tuples."""
    fields = ("customer_id", "order_date", "total_value")
    records = [
        {"order_id": order_id, "loaded_at": row[1] or day(0), **dict(zip(fields, row))}
        for order_id, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(
        make_arrow_table(DELIVERED_ORDERS, records), DELIVERED_ORDERS.schema
    )


def make_customers_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a customers DataFrame from tuples of leading column values."""
    return make_df(spark, CUSTOMERS.schema, rows)


def collect_by_key(df: DataFrame, key: str = "customer_id") -> dict:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a statement in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        if actual_row != expected_row:
            mismatched_cols = [
                name
                for name in actual_row
                if not _values_match(actual_row[name], expected_row[name])
            ]
            assert (
                not mismatched_cols
            ), f"{mismatched_cols} differ:\n{actual_row}\n{expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right
