"""Tests for idempotency and failure recovery in upserts, backfills and publishing."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ebbtide import storage
from ebbtide.functions.timestamps import timestamp
from ebbtide.jobs import upserts
from ebbtide.jobs.backfill import backfill_features
from ebbtide.jobs.publish import publish_runs
from ebbtide.operators.features import feature_matrix
from ebbtide.operators.profiles import profile_periods, profiles_as_of
from ebbtide.plans import incremental, shop
from ebbtide.sources.incremental import AppendedTable
from ebbtide.sources.schemas import (
    CUSTOMERS,
    DELIVERED_ORDERS,
    PROFILE_UPDATES,
    SCORE_LOG,
)
from ebbtide.sources.tables import read_table
from ebbtide.sources.versions import resolve_part_paths
from tests.odd_shop import CUTOFF, START
from tests.support import (
    assert_same_rows,
    make_customers_df,
    day,
    make_df,
    make_orders_df,
    run_sql,
)


def split_into_unordered_batches(df, num_batches):
    """Split ``df`` into ``num_batches`` batches by row hash, so they follow no column's order."""
    return [
        df.filter(F.pmod(F.hash(*df.columns), num_batches) == n)
        for n in range(num_batches)
    ]


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_order_upsert_handles_out_of_order_and_duplicate_batches(
    spark, odd_dir, tmp_path
):
    table = upserts.current_orders(spark, str(tmp_path))
    batches = split_into_unordered_batches(
        read_table(spark, odd_dir, DELIVERED_ORDERS), 9
    )
    for batch in batches + batches[:1]:
        table.merge(batch)
    assert len(list(tmp_path.glob("current_orders/*merged*"))) == 1
    assert_same_rows(table.read(), run_sql(incremental.CURRENT_ORDERS_SQL, odd_dir))


def test_failed_merge_preserves_last_committed_version(spark, tmp_path):
    table = upserts.current_orders(spark, str(tmp_path))
    table.merge(make_orders_df(spark, [(1, day(0), 5.0)]))
    correction = make_orders_df(spark, [(1, day(1), 6.0)]).repartition(2)
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            correction.withColumn("price", F.raise_error("stopped").cast("double"))
        )
    # Simulate a crash after the data files are written but before they are committed.
    correction.write.parquet(f"{table.folder}/{2:020d}-increment-unfinished")
    (tmp_path / "current_orders" / "manifest-0.json").write_text("[2, 2, null, [")
    assert [row.total_value for row in table.read().collect()] == [5.0]
    table.merge(correction)
    assert [row.total_value for row in table.read().collect()] == [6.0]


def test_compaction_limits_part_count_and_storage_calls(spark, tmp_path, monkeypatch):
    calls, resolve = [], storage._resolve
    monkeypatch.setattr(
        storage, "_resolve", lambda *args: calls.append(args) or resolve(*args)
    )
    table = AppendedTable(spark, str(tmp_path), "id bigint", merge_width=3)
    calls_per_read = set()
    (tmp_path / "not-ours").mkdir()
    for batch_id in range(20):
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        calls.clear()
        df = table.read()
        calls_per_read.add(len(calls))
    assert sorted(row.id for row in df.collect()) == list(range(20))
    assert [part.age for part in table.manifest().parts] == [2, 2, 0, 0]
    assert max(calls_per_read) == 6
    assert len(list(tmp_path.glob("0*"))) < 12 and (tmp_path / "not-ours").exists()


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path):
    table = AppendedTable(
        spark, str(tmp_path), "id bigint", lookup_key=["id"], bucket_bytes=8000
    )
    table.add(spark.range(20_000, numPartitions=2))
    table.add(spark.range(5_000, numPartitions=1))
    assert [part.buckets for part in table.manifest().parts] == [16, 4]
    candidates_df = table.candidates(spark.range(7, 8))
    assert candidates_df.filter("id = 7").count() == 2
    assert candidates_df.select(F.input_file_name()).distinct().count() == 2
    assert table.candidates(spark.range(0)).isEmpty() and table.read().count() == 25_000


def test_profile_updates_are_idempotent_on_full_replay(
    spark, odd_dir, tmp_path, caplog
):
    batches = split_into_unordered_batches(
        read_table(spark, odd_dir, PROFILE_UPDATES), 2
    )
    with caplog.at_level("INFO", "ebbtide"):
        for num_batches in (1, 2):
            table = upserts.current_customers(spark, str(tmp_path))
            upserts.initialize_customers(table, read_table(spark, odd_dir, CUSTOMERS))
            for batch in batches[:num_batches]:
                upserts.merge_profile_updates(table, batch)
    assert_same_rows(table.read(), run_sql(incremental.CURRENT_CUSTOMERS_SQL, odd_dir))
    assert "rejected" in caplog.text


def test_stale_and_invalid_scores_do_not_overwrite_current_risk(spark, tmp_path):
    table = upserts.current_risk(spark, str(tmp_path))
    for probability, cutoff in [
        (0.8, day(5)),
        (0.1, day(1)),
        (None, day(9)),
        (37.5, day(9)),
    ]:
        upserts.merge_scores(
            table, make_df(spark, SCORE_LOG.schema, [(1, probability, "m", cutoff)])
        )
    assert table.read().collect() == [("m", 1, day(5), 0.8, "high")]


def test_monthly_totals_do_not_double_count_replayed_loads(spark, odd_dir, tmp_path):
    orders = read_table(spark, odd_dir, DELIVERED_ORDERS)
    early = datetime(1969, 6, 1, 1)
    end = datetime(1980, 1, 1)
    for watermark in (early, early, CUTOFF, early, end, CUTOFF):
        table = upserts.monthly_totals(spark, str(tmp_path))
        upserts.update_monthly_totals(table, orders, watermark)
    assert upserts.get_load_watermark(table) == end
    assert_same_rows(table.read(), run_sql(incremental.MONTHLY_TOTALS_SQL, odd_dir))


def test_backfill_resumes_and_overwrites_only_incomplete_or_forced_cutoffs(
    spark, odd_dir, tmp_path
):
    inputs = shop.load_feature_inputs(spark, odd_dir)
    earlier = datetime(1970, 1, 1)
    backfill_features(inputs, str(tmp_path), [earlier])
    committed_mtimes = get_part_file_mtimes(tmp_path)
    # Simulate a crash before the cutoff's partition is marked complete.
    uncommitted_path = f"{tmp_path}/features/as_of={CUTOFF:%Y%m%d%H%M%S%f}"
    spark.range(3).toDF("customer_id").write.parquet(uncommitted_path)

    resumed_df = backfill_features(inputs, str(tmp_path), [START, earlier, CUTOFF])
    expected = [
        feature_matrix(inputs.history.orders, inputs.customers, c)
        for c in (earlier, CUTOFF)
    ]
    assert_same_rows(resumed_df.drop("cutoff"), expected[0].union(expected[1]))

    mtimes_before_redo = get_part_file_mtimes(tmp_path)
    recomputed_df = backfill_features(inputs, str(tmp_path), [CUTOFF], redo=True)
    assert_same_rows(recomputed_df.drop("cutoff"), expected[1])
    assert committed_mtimes.items() < get_part_file_mtimes(tmp_path).items()
    assert get_part_file_mtimes(tmp_path) != mtimes_before_redo


def test_republishing_a_run_overwrites_only_that_run(spark, tmp_path):
    initial_scores = [
        (1, 0.1, "a b", day(0)),
        (2, 0.2, "a b", day(0)),
        (1, 0.5, "a/b", day(0)),
    ]
    for scores in (initial_scores, [(3, 0.9, "a b", day(0))]):
        published_df = publish_runs(
            make_df(spark, SCORE_LOG.schema, scores), str(tmp_path)
        )
    assert sorted(published_df.collect()) == [
        ("a b", day(0), 3, 0.9, "high"),
        ("a/b", day(0), 1, 0.5, "medium"),
    ]
    assert len(resolve_part_paths(spark, str(tmp_path / "run_predictions"))) == 2


def test_late_arriving_profile_update_revises_history(spark, tmp_path):
    def apply_updates(*updates):
        rows = [
            (n, 1, day(0), None, segment, None, None, day(offset))
            for n, segment, offset in updates
        ]
        table = upserts.profile_versions(spark, str(tmp_path))
        upserts.initialize_customers(
            table, make_customers_df(spark, [(1, day(0), None, "gold")])
        )
        upserts.merge_profile_updates(
            table, make_df(spark, PROFILE_UPDATES.schema, rows)
        )
        return profile_periods(table.read())

    def collect_periods(periods):
        return [
            (row.valid_from, row.valid_to, row.segment)
            for row in sorted(periods.collect())
        ]

    assert collect_periods(apply_updates((1, "gold", 20))) == [(None, None, "gold")]
    expected = [
        (None, day(10), "gold"),
        (day(10), day(20), "Gold"),
        (day(20), None, "gold"),
    ]
    assert collect_periods(apply_updates((3, "Gold", 10))) == expected
    periods = apply_updates((2, "silver", 10), (1, "gold", 20))
    assert collect_periods(periods) == expected
    segments = [
        profiles_as_of(periods, day(offset)).select("segment").collect()
        for offset in (-5, 10, 20)
    ]
    assert segments == [[("gold",)], [("Gold",)], [("gold",)]]


def test_profile_periods_handles_skewed_customer(spark, as_if_large):
    update_columns = {
        **dict.fromkeys(
            ["country", "marketing_channel", "registration_date"], F.lit(None)
        ),
        "customer_id": F.lit(1),
        "segment": F.expr("string(nullif(id div 3 % 2, 0))"),
        "last_profile_update": timestamp(day(0))
        + F.make_dt_interval(F.col("id").cast("int")),
    }
    periods = sorted(
        profile_periods(spark.range(6000).withColumns(update_columns)).collect()
    )
    ends = [*map(day, range(3, 6000, 3)), None]
    assert [row[1:4] for row in periods] == [
        (n + 1, day(3 * n), end) for n, end in enumerate(ends)
    ]
