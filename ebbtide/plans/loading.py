"""Raw CSV ingestion, star schema export and prediction publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.jobs import publish
from ebbtide.plans import shop
from ebbtide.plans import shop_sql as sql
from ebbtide.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS, Table
from ebbtide.sources.tables import read_raw_table, read_table
from ebbtide.storage import scratch_folder


def load_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed records from the raw order CSV files, without further cleaning.

    Lines with malformed quoting, the wrong field count, an unparseable number or a missing ID are
    rejected and counted, so they never fail the load. Invalid dates are set to null.
    """
    return read_raw_table(spark, data_dir, ORDERS)


def load_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed records from the raw customer CSV files, without further cleaning.

    Strings are preserved exactly, and rows with the same ID are not deduplicated.
    """
    return read_raw_table(spark, data_dir, CUSTOMERS)


def load_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed records from the raw product CSV files, without further cleaning.

    Lines whose price has a currency symbol or a decimal comma are rejected rather than coerced.
    """
    return read_raw_table(spark, data_dir, PRODUCTS)


def _build_csv_parse_sql(lines: str, table: Table) -> str:
    field_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    type_patterns = {
        "bigint": r"(-?[0-9]+)(?:\.0)?",
        "int": r"(-?[0-9]+)(?:\.0)?",
        "double": r"([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]{1,2})?)",
        "timestamp_ntz": r"(\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?)",
    }
    select_exprs = []
    validity_checks = [f"{table.columns[0]} IS NOT NULL"]
    for position, (name, dtype) in enumerate(table.types.items(), 1):
        value_expr = f"fields[{position}]"
        if dtype != "string":
            extract_expr = (
                f"regexp_extract({value_expr}, '^{type_patterns[dtype]}$', 1)"
            )
            value_expr = f"try_cast({extract_expr} AS {dtype.removesuffix('_ntz')})"
        if dtype in ("bigint", "int", "double"):
            validity_checks.append(
                f"(fields[{position}] IS NULL OR {name} IS NOT NULL)"
            )
        select_exprs.append(f"{value_expr} AS {name}")
    return f"""
        SELECT {", ".join(select_exprs)}
        FROM (
            SELECT [
                nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
                FOR f IN regexp_extract_all(',' || line, ',({field_pattern})', 1)
            ] AS fields
            FROM {lines}
            WHERE regexp_full_match(line, '{field_pattern}(?:,{field_pattern}){{{len(select_exprs) - 1}}}')
        )
        WHERE {" AND ".join(validity_checks)}
    """


LOADED_ORDERS_SQL = _build_csv_parse_sql("orders_csv", ORDERS)
LOADED_CUSTOMERS_SQL = _build_csv_parse_sql("customers_csv", CUSTOMERS)
LOADED_PRODUCTS_SQL = _build_csv_parse_sql("products_csv", PRODUCTS)


def star_schema_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three star schema tables as CSV, then read them back and join them.

    The export is for systems outside Spark. Reading it back shows that all values round-trip,
    except that empty strings and NaN become null.
    """
    export_dir = scratch_folder(spark, "export")
    publish.export_star_schema(
        *(read_table(spark, data_dir, t) for t in publish.STAR_TABLES), export_dir
    )
    return publish.read_star_schema(spark, export_dir)


EXPORTED_STAR_SQL = """
    SELECT o.* EXCLUDE (loaded_at) REPLACE (
            if(isnan(price), NULL, price) AS price,
            if(isnan(total_value), NULL, total_value) AS total_value
        ),
        c.* EXCLUDE (customer_id) REPLACE (
            nullif(country, '') AS country, nullif(segment, '') AS segment,
            nullif(marketing_channel, '') AS marketing_channel
        ),
        nullif(product_type, '') AS product_type,
        if(isnan(base_price), NULL, base_price) AS base_price,
        nullif(margin_group, '') AS margin_group
    FROM shop_orders o
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
    LEFT JOIN shop_products p ON p.product_id = o.product_id
"""


def publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each logged run as a CSV directory with risk buckets, and return the published rows.

    Campaign tools consume a single run's directory. Failed scores are not published.
    """
    return publish.publish_runs(
        shop.scores(spark, data_dir), scratch_folder(spark, "publish")
    )


PUBLISHED_PREDICTIONS_SQL = f"""
    SELECT model_name, cutoff, customer_id,
        round_even(round(churn_probability * 1e6, 9), 0) / 1e6 AS churn_probability,
        {sql.RISK_BUCKET} AS risk_bucket
    FROM ({sql.SCORES})
"""
