"""Streaming results match batch results regardless of arrival order or crashes."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ebbtide.operators.feature_store import FeatureStore
from ebbtide.plans import features, incremental, shop
from ebbtide.sources import incremental as tables
from ebbtide.sources.schemas import DELIVERED_ORDERS, FEATURE_REQUESTS
from ebbtide.sources.tables import read_table
from ebbtide.storage import exists, materialize, short_lived_checkpoints, write_text
from ebbtide.streaming.aggregates import CustomerState, TrailingWindows
from ebbtide.streaming.alerts import InactivityAlerts
from ebbtide.streaming.files import read_file_stream, replay_table
from ebbtide.streaming.ingest import OrderIngest
from tests.support import assert_same_rows, day, make_orders_df, run_sql

JOBS = {
    OrderIngest: incremental.LANDED_ORDERS_SQL,
    CustomerState: incremental.CUSTOMER_STATE_SQL,
    TrailingWindows: incremental.TRAILING_WINDOWS_SQL,
    InactivityAlerts: incremental.INACTIVITY_ALERTS_SQL,
}


@dataclass
class CrashAfterCommit:
    """Test double for the manifest writer that raises right after the Nth commit."""

    commits_left: int

    def __call__(self, spark, path, text):
        write_text(spark, path, text)
        self.commits_left -= 1
        if self.commits_left == 0:
            raise RuntimeError("crash")


@pytest.mark.parametrize("job_class", JOBS)
def test_crash_recovery_is_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch, job_class
):
    # The edge-case orders are stored in random order, so most rows in each batch arrive late.
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    orders = pq.read_table(f"{odd_dir}/shop_orders.parquet")
    for n in range(4):
        pq.write_table(
            orders.take(list(range(n, len(orders), 4))), input_dir / f"{n}.parquet"
        )

    def run_job():
        job = job_class(spark, str(tmp_path / "out"))
        stream = read_file_stream(
            spark, str(input_dir), DELIVERED_ORDERS, files_per_batch=1
        )
        job.start(stream).awaitTermination()
        return job

    monkeypatch.setattr(tables, "write_text", CrashAfterCommit(3))
    with pytest.raises(StreamingQueryException, match="crash"):
        run_job()
    assert_same_rows(run_job().read(), run_sql(JOBS[job_class], odd_dir))


@pytest.mark.parametrize("files", [1, 6])
def test_replay_produces_multiple_micro_batches(spark, tmp_path, files):
    orders = make_orders_df(spark, [(n % 7, day(n), 1.0) for n in range(300)])
    orders.repartition(files).write.parquet(str(tmp_path / "shop_orders.parquet"))
    stream = replay_table(spark, str(tmp_path), DELIVERED_ORDERS)
    query = CustomerState(spark, str(tmp_path)).start(stream)
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 300)


def test_invalid_rows_are_quarantined_once_with_reason(spark, tmp_path):
    job = OrderIngest(spark, str(tmp_path))
    batch = make_orders_df(
        spark, [(None, day(0)), (1, None), (None, None), (1, day(0))]
    )
    job.handle_batch(batch, 0)
    job.handle_batch(batch, 1)
    assert job.read().count() == 1
    assert sorted(job.quarantine.read().select("order_id", "reason").collect()) == [
        (1, "missing customer_id"),
        (2, "missing order_date"),
        (3, "missing customer_id, missing order_date"),
    ]


def test_alert_is_raised_corrected_and_withdrawn(spark, tmp_path):
    job = InactivityAlerts(spark, str(tmp_path))

    def process_order(batch_id, customer_id, order_day):
        job.handle_batch(
            make_orders_df(spark, [(customer_id, day(order_day), 1.0)]), batch_id
        )
        changes = job.alerts.versions().filter(f"batch = {batch_id}")
        return changes.select(
            "customer_id", "change", "alert_at", "returned_at"
        ).collect()

    assert process_order(0, 1, 0) == []
    assert process_order(1, 2, 90) == [(1, "raised", day(90), None)]
    assert process_order(2, 1, 120) == [(1, "corrected", day(90), day(120))]
    assert process_order(3, 1, 60) == [(1, "withdrawn", day(90), None)]
    assert job.read().isEmpty()


def test_alerts_are_unchanged_by_bucketing_and_compaction(spark, odd_dir, tmp_path):
    job = InactivityAlerts(spark, str(tmp_path))
    orders = read_table(spark, odd_dir, DELIVERED_ORDERS)
    for table in (job.activity, job.alerts, job.silences):
        table.bucket_bytes, table.merge_width = 2000, 2
    for batch_id, date_predicate in enumerate(
        ["< '1969-10-01'", "< '1970-03-01'", "IS NOT NULL"]
    ):
        job.handle_batch(orders.filter(f"order_date {date_predicate}"), batch_id)
        orders = orders.filter(f"NOT order_date {date_predicate}")
    assert job.activity.manifest().parts[0].buckets > 1
    assert_same_rows(job.read(), run_sql(incremental.INACTIVITY_ALERTS_SQL, odd_dir))


def test_feature_store_serves_features_without_reading_orders(spark, shop_dir):
    history, customers = shop.load_feature_inputs(spark, shop_dir)
    store = FeatureStore(history, customers, bucket_bytes=200_000)
    assert history.hot_accounts and store.totals.manifest().parts[0].buckets > 1
    features_df = store.request_features(read_table(spark, shop_dir, FEATURE_REQUESTS))
    assert not any("shop_orders" in path for path in features_df.inputFiles())
    assert_same_rows(features_df, run_sql(features.REQUEST_FEATURES_SQL, shop_dir))


def test_short_lived_checkpoints_are_deleted_on_exit(spark):
    long_lived_df = materialize(spark.range(3))
    with short_lived_checkpoints():
        short_lived_df = materialize(long_lived_df.filter("id > 0"))
        checkpoint_path = (
            short_lived_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        assert exists(spark, checkpoint_path)
    assert not exists(spark, checkpoint_path) and long_lived_df.count() == 3
