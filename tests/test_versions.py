"""Failures and bad input never destroy existing output. All faults here are simulated."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from ebbtide import cli, storage
from ebbtide.jobs import layout, releases
from ebbtide.jobs.inputs import load_inputs
from ebbtide.jobs.publish import export_star_schema
from ebbtide.jobs.releases import ReleaseStore
from ebbtide.models.classifier import ChurnModel
from ebbtide.models.trees import BoostingParams
from ebbtide.session import run_concurrently
from ebbtide.sources.csv_folders import read_csv, write_csv
from ebbtide.sources.reports import ReportStore
from ebbtide.sources.schemas import ORDERS, PRODUCTS
from ebbtide.sources.tables import read_table
from ebbtide.sources.versions import VersionedFolder, resolve_content_path, replacing
from tests.support import (
    make_arrow_table,
    collect_by_key,
    make_customers_df,
    day,
    make_df,
    make_orders_df,
    make_recency_model,
)

HEADER = ",".join(PRODUCTS.columns)
ONE_PRODUCT = make_arrow_table(PRODUCTS, [{"product_id": 2}])


def put(folder, **texts):
    with folder.update() as draft:
        for name, text in texts.items():
            storage.write_text(folder.spark, draft.new_part(name), text)


def texts(folder):
    return {
        name: storage.read_text(folder.spark, path)
        for name, path in folder.paths().items()
    }


def with_task_failure(df):
    """Return a DataFrame with the same schema that raises in a Spark task when evaluated."""
    return df.repartition(2).filter(
        F.raise_error(F.concat(F.lit("broken"), F.rand())).isNull()
    )


def test_updates_preserve_other_parts_and_roll_back_one_version_at_a_time(
    spark, tmp_path
):
    folder = VersionedFolder(spark, str(tmp_path))
    for update in ({"a": "1", "b": "1"}, {"a": "2"}, {"b": "3"}):
        put(folder, **update)
    folder.roll_back()
    put(folder, a="4")
    assert texts(folder) == {"a": "4", "b": "1"}
    for previous_value in "21":
        folder.roll_back()
        assert texts(folder) == {"a": previous_value, "b": "1"}
    with pytest.raises(LookupError, match="no earlier version"):
        folder.roll_back()


def test_superseded_lists_only_parts_outside_rollback_retention(
    spark, tmp_path, capsys
):
    def read_superseded_parts(rollbacks):
        cli.main(
            ["superseded", "--output", str(tmp_path), "--rollbacks", str(rollbacks)]
        )
        return sorted(
            storage.read_text(spark, path) for path in capsys.readouterr().out.split()
        )

    folder = VersionedFolder(spark, str(tmp_path))
    assert read_superseded_parts(0) == []
    for update in ({"a": "a1", "b": "b1"}, {"a": "a2"}, {"a": "undone"}):
        put(folder, **update)
    folder.roll_back()
    put(folder, a="a3")
    with folder.update() as draft:
        storage.write_text(spark, draft.new_part("a"), "unfinished")
        assert read_superseded_parts(0) == ["a1", "a2", "undone"]
        assert read_superseded_parts(1) == ["a1", "undone"]
        assert read_superseded_parts(9) == ["undone"]


def test_concurrent_updates_are_not_lost(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    run_concurrently(
        spark, [partial(put, folder, **{name: name}) for name in "abcdefgh"]
    )
    assert texts(folder) == {name: name for name in "abcdefgh"}


def test_crash_before_or_during_commit_leaves_output_unchanged(
    spark, tmp_path, monkeypatch
):
    def crash_during_write(spark, path, text):
        storage.write_bytes(spark, path, text[:5].encode())
        raise SystemExit

    with pytest.raises(SystemExit), replacing(spark, str(tmp_path)) as path:
        crash_during_write(spark, path, "the very first")
    assert resolve_content_path(spark, str(tmp_path)) is None

    folder = VersionedFolder(spark, str(tmp_path))
    put(folder, a="old")
    with monkeypatch.context() as patch, pytest.raises(
        SystemExit
    ), folder.update() as draft:
        storage.write_text(spark, draft.new_part("a"), "new")
        patch.setattr(storage, "write_text", crash_during_write)
    put(folder, b="later")
    assert texts(folder) == {"a": "old", "b": "later"}


def test_failed_report_preserves_existing_model_and_reports(spark, tmp_path):
    output_dir = str(tmp_path)
    old_df = spark.range(1)
    new_df = spark.range(2)
    layout.save_model_with_reports(
        spark, output_dir, make_recency_model(1), {"a": old_df, "b": old_df}
    )
    with pytest.raises(Exception, match="broken"):
        layout.save_model_with_reports(
            spark,
            output_dir,
            make_recency_model(2),
            {"a": new_df, "b": with_task_failure(new_df)},
        )
    assert ChurnModel.load(spark, layout.get_model_dir(output_dir)).n_trees == 1
    store = ReportStore(spark, str(tmp_path / "reports"))
    assert [store.load(name).count() for name in "ab"] == [1, 1]
    assert len(list(tmp_path.glob("*/_data/*"))) == 3


def test_failed_write_preserves_existing_csv_folders(spark, tmp_path):
    orders = make_orders_df(spark, [(1, day(0), 1.0)])
    customers = make_customers_df(spark, [(1,)])
    products = make_df(spark, PRODUCTS.schema, [(1,)])
    export_star_schema(orders, customers, products, str(tmp_path))
    for failing_write in (
        lambda: write_csv(
            with_task_failure(products), str(tmp_path / PRODUCTS.name), PRODUCTS
        ),
        lambda: export_star_schema(
            orders.limit(0), customers, with_task_failure(products), str(tmp_path)
        ),
    ):
        with pytest.raises(Exception, match="broken"):
            failing_write()
    for table in (ORDERS, PRODUCTS):
        assert read_csv(spark, str(tmp_path / table.name), table).count() == 1


def test_release_is_published_atomically(spark, odd_dir, tmp_path, monkeypatch, capsys):
    def fail_after_step(step):
        raise RuntimeError(f"stopped after {step}")

    def get_current_state():
        release = store.current()
        return release.summary(), release.model().n_trees

    store = ReleaseStore(spark, str(tmp_path))
    inputs = load_inputs(spark, odd_dir, str(tmp_path))
    data = releases.training_data(*inputs)
    assert store.current() is None
    store.publish(inputs, params=BoostingParams(2))
    initial_state = get_current_state()
    assert (
        initial_state[0]["release_no"] == 1
        and initial_state[0]["n_train"] == data.augmented.count()
    )

    monkeypatch.setattr(releases, "training_data", lambda *_: data)
    publish_second_release = partial(
        store.publish, inputs, params=BoostingParams(3), thresholds={"max_ece": -1}
    )
    for step in ("model", "reports", "predictions"):
        with pytest.raises(RuntimeError, match=f"stopped after {step}"):
            publish_second_release(on_step=fail_after_step)
        assert get_current_state() == initial_state
        monkeypatch.setattr(releases, "fit_classifier", None)
    assert [
        publish_second_release(on_step=fail_after_step).number for _ in range(2)
    ] == [2, 2]
    assert get_current_state()[1] == 3
    assert not collect_by_key(store.current().reports.load("gates"), "check_name")[
        "max_ece"
    ].passed

    for command in ("roll-back", "current"):
        cli.main([command, "--output", str(tmp_path)])
    assert (
        get_current_state() == initial_state
        and store.current().folder in capsys.readouterr().out
    )
    assert [release.model().n_trees for release in store.releases()] == [2, 3]
    assert store.publish(inputs, params=BoostingParams(2)).number == 1
