"""Tests that bucketing, cohort filters and write-time audits reduce work without changing results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ebbtide.jobs.inputs import load_inputs
from ebbtide.jobs.prepare import prepare, read_prepared
from ebbtide.operators import cleaning
from ebbtide.operators.bloom import bloom_semi_join
from ebbtide.operators.cleaning import WriteAudit, clean_customers, cleaning_audit
from ebbtide.operators.datasets import labelled_snapshots, snapshot_cutoffs
from ebbtide.operators.gaps import order_gaps
from ebbtide.operators.totals import totals_at_cutoffs
from ebbtide.plans import shop
from ebbtide.sources.schemas import CUSTOMERS, ORDERS
from ebbtide.sources.tables import read_table
from tests.support import assert_same_rows, make_customers_df, day, make_df, write_table


@pytest.fixture(scope="module")
def prepared_dir(spark, shop_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("prepared") / "it's a café")
    prepare(spark, shop_dir, output_dir, buckets=5)
    # Simulate a new session, which has the files but no catalog entries.
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    return output_dir


def find_exchanges(df):
    """Return the shuffle exchanges in the physical plan, whether or not it has been executed."""

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        elif node.nodeName() == "Exchange":
            yield node
        for child_index in range(node.children().size()):
            yield from walk(node.children().apply(child_index))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def find_shuffled_parts(df):
    """Return which order scans (bucketed or hot) feed a shuffle. Only catalog table scans are named."""
    subtrees = "".join(exchange.treeString() for exchange in find_exchanges(df))
    table_names = re.findall(r"FileScan parquet (\S*)\[\S*order_date", subtrees)
    return {"bucketed" if name else "hot" for name in table_names}


def test_features_and_gaps_shuffle_only_hot_accounts(
    spark, as_if_large, shop_dir, prepared_dir, monkeypatch
):
    expected = shop.load_feature_inputs(spark, shop_dir)
    monkeypatch.setattr(cleaning, "exact_percentile", None)
    history, customers = load_inputs(spark, prepared_dir, prepared_dir)
    cutoffs = snapshot_cutoffs(history).values()
    features_df = labelled_snapshots(history, customers, cutoffs)
    assert find_shuffled_parts(features_df) == {"hot"}
    assert_same_rows(features_df, labelled_snapshots(*expected, cutoffs))

    hot, bucketed = history.parts
    assert hot.hot_accounts == expected.history.hot_accounts != []
    assert not find_exchanges(order_gaps(bucketed.orders, bucketed.hot_accounts))
    assert find_shuffled_parts(order_gaps(history.orders, ())) == {"bucketed", "hot"}


def test_prepare_rejects_null_customer_ids_without_modifying_tables(
    spark, prepared_dir, tmp_path
):
    audit_before = read_prepared(spark, prepared_dir).audit.collect()
    write_table(tmp_path, ORDERS, [{"customer_id": 1, "order_date": day(0)}])
    write_table(tmp_path, CUSTOMERS, [{"customer_id": None}])
    with pytest.raises(ValueError, match="1 customer rows have no customer_id"):
        prepare(spark, str(tmp_path), prepared_dir)
    assert read_prepared(spark, prepared_dir).audit.collect() == audit_before


@pytest.mark.parametrize(
    ("max_blocks", "strays"), [(1 << 20, 0.015), (200, 0.25), (100, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, as_if_large, max_blocks, strays
):
    keys_df = spark.range(-100_000, 100_000).select(
        (F.col("id") * 2**40).alias("key"), "id"
    )
    filtered_df = bloom_semi_join(
        keys_df, keys_df.filter("id % 10 = 0"), "key", max_blocks
    )
    counts = dict(filtered_df.groupBy(F.col("id") % 10 == 0).count().collect())
    assert counts[True] == 20_000 and strays / 3 < counts[False] / 180_000 <= strays


def test_bloom_filter_handles_nulls_duplicates_mixed_int_types_and_empty_cohort(spark):
    df = make_df(spark, "key bigint", [(1,), (1,), (2,), (None,)])
    cohort = make_df(spark, "key int", [(1,), (1,), (None,)])
    assert bloom_semi_join(df, cohort, "key").collect() == [(1,), (1,)]
    assert bloom_semi_join(df, cohort.limit(0), "key").collect() == []


def test_order_shuffle_size_scales_with_cohort_size(spark, as_if_large, shop_dir):
    history, customers = shop.load_feature_inputs(spark, shop_dir)

    def run_and_measure_shuffle(cohort):
        cutoffs = [history.cutoff()]
        hot = history.hot_accounts
        totals = totals_at_cutoffs(history.orders, cutoffs, hot=hot, cohort=cohort)
        rows = sorted(totals.collect())
        return rows, max(
            node.metrics().apply("dataSize").value() for node in find_exchanges(totals)
        )

    all_rows, all_bytes = run_and_measure_shuffle(None)
    for num_buckets in (3, 20):
        cohort = customers.filter(F.pmod(F.hash("customer_id"), num_buckets) == 0)
        cohort_ids = {row.customer_id for row in cohort.collect()}
        rows, cohort_bytes = run_and_measure_shuffle(cohort)
        assert rows == [row for row in all_rows if row.customer_id in cohort_ids]
        assert cohort_bytes < 1.5 * all_bytes / num_buckets


def test_write_audit_matches_scan_based_audit(spark, odd_dir, tmp_path):
    raw_df = read_table(spark, odd_dir, ORDERS)
    audit = WriteAudit(raw_df, "orders", "order_date")
    cleaning.filter_valid_orders(audit.rows).write.parquet(str(tmp_path / "orders"))
    expected = cleaning_audit(raw_df, "orders", "order_date").first().asDict()
    assert (
        audit.counts() == audit.counts(rows_stored=-1) == expected
        and expected["rows_dropped"]
    )


def test_cleaning_reads_each_customer_once(spark, caplog):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = make_customers_df(spark, [(1, day(0)), (2, None), (3, day(1))])
    with caplog.at_level("INFO", "ebbtide"):
        assert (
            clean_customers(raw_df.mapInArrow(count_rows, raw_df.schema)).count() == 2
        )
    assert rows_read.value == 3 and "2 rows kept, 1 dropped" in caplog.text
    assert clean_customers(raw_df.limit(0)).count() == 0
