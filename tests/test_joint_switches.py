"""Related outputs commit atomically, regardless of where a job fails. Failures are injected."""

from __future__ import annotations

import shutil
from contextlib import contextmanager, suppress
from itertools import count

import pytest
from pyspark.sql import functions as F

from ebbtide import storage
from ebbtide.jobs import dashboard, layout
from ebbtide.jobs.backfill import backfill_features, read_backfill
from ebbtide.jobs.inputs import Inputs
from ebbtide.jobs.predict import predict_with
from ebbtide.jobs.publish import STAR_TABLES, export_star_schema, publish_runs
from ebbtide.models.classifier import ChurnModel
from ebbtide.operators.cleaning import clean_history
from ebbtide.sources import versions
from ebbtide.sources.csv_folders import read_csv
from ebbtide.sources.reports import ReportStore
from ebbtide.sources.schemas import PREDICTIONS, SCORE_LOG
from ebbtide.sources.score_log import log_scores, read_run_predictions
from ebbtide.sources.tables import read_table
from ebbtide.sources.versions import VersionedFolder, resolve_part_paths, together
from tests.support import (
    make_customers_df,
    day,
    make_df,
    make_orders_df,
    make_recency_model,
)
from tests.test_versions import with_task_failure, put, texts


@contextmanager
def interrupted(step, action=None):
    """Abort the block, or run ``action`` if given, just before publishing file number ``step``.

    Markers that abandon an earlier interrupted commit do not count as steps.
    """
    step_counter = count()

    def publish_with_fault(spark, location, text):
        if text != "abandoned" and next(step_counter) == step:
            if action is None:
                raise SystemExit
            action()
        return storage.publish_text(spark, location, text)

    with pytest.MonkeyPatch.context() as patch, suppress(SystemExit):
        patch.setattr(versions, "publish_text", publish_with_fault)
        yield


def create_existing_folders(spark, parent_dir):
    folders = [VersionedFolder(spark, str(parent_dir / name)) for name in "xyz"]
    for folder in folders:
        put(folder, a="old")
    return folders


def put_atomically(folders, **contents):
    with together():
        for folder in folders:
            put(folder, **contents)


def make_inputs(spark, n_customers):
    orders = make_orders_df(
        spark, [(customer_id, day(0), 1.0) for customer_id in range(n_customers)]
    )
    return Inputs(clean_history(orders), make_customers_df(spark, []))


def make_score_log(spark, **probabilities):
    return make_df(
        spark, SCORE_LOG.schema, [(1, p, m, day(0)) for m, p in probabilities.items()]
    )


def collect_scores_by_model(df):
    return sorted(df.select("model_name", "churn_probability").collect())


@pytest.mark.parametrize("step", range(7))
def test_multi_folder_commit_is_atomic_when_killed_at_any_step(spark, tmp_path, step):
    folders = create_existing_folders(spark, tmp_path)
    expected = "new" if step > 3 else "old"
    with interrupted(step):
        put_atomically(folders, a="new")
    assert [texts(folder) for folder in folders] == [{"a": expected}] * 3
    for folder in folders:
        put(folder, b="later")
        assert texts(folder) == {"a": expected, "b": "later"}
        folder.roll_back()
        assert texts(folder) == {"a": expected}


def test_concurrent_write_succeeds_and_aborts_entire_transaction(spark, tmp_path):
    folders = create_existing_folders(spark, tmp_path)
    with interrupted(3, lambda: put(folders[2], b="rival")), pytest.raises(
        OSError, match="none"
    ):
        put_atomically(folders, a="new")
    assert [texts(folder) for folder in folders[1:]] == [
        {"a": "old"},
        {"a": "old", "b": "rival"},
    ]
    assert [len(folder.history()) for folder in folders] == [1, 1, 2]


def test_nested_transactions_commit_and_roll_back_with_outer_transaction(
    spark, tmp_path
):
    folders = create_existing_folders(spark, tmp_path)
    with pytest.raises(KeyError), together():
        put_atomically(folders, a="new")
        raise KeyError
    assert len(list(tmp_path.glob("*/_data/a-*"))) == 3
    with together():
        put_atomically(folders, a="new")
        put(folders[0], b="too")
        assert texts(folders[0]) == {"a": "old"}
    assert [texts(folder) for folder in folders[:2]] == [
        {"a": "new", "b": "too"},
        {"a": "new"},
    ]


def test_committed_folder_is_self_contained(spark, tmp_path):
    put_atomically(create_existing_folders(spark, tmp_path / "here"), a="new")
    (tmp_path / "here").rename(tmp_path / "there")
    assert texts(VersionedFolder(spark, str(tmp_path / "there" / "z"))) == {"a": "new"}


def test_model_and_reports_are_saved_atomically(spark, tmp_path):
    def read_tree_counts():
        model = ChurnModel.load(spark, layout.get_model_dir(output_dir))
        return model.n_trees, layout.reports(spark, output_dir).load("trees").count()

    output_dir = str(tmp_path)
    layout.save_model_with_reports(
        spark, output_dir, make_recency_model(1), {"trees": spark.range(1)}
    )
    for step, expected in enumerate([1, 1, 1, 2]):
        with interrupted(step):
            layout.save_model_with_reports(
                spark, output_dir, make_recency_model(2), {"trees": spark.range(2)}
            )
        assert read_tree_counts() == (expected, expected)


def test_star_schema_export_is_atomic(spark, tmp_path):
    def export(n_rows):
        tables = (
            make_df(spark, table.schema, [(1,)] * n_rows) for table in STAR_TABLES
        )
        export_star_schema(*tables, str(tmp_path))

    export(1)
    for step, expected in ((2, 1), (4, 2)):
        with interrupted(step):
            export(2)
        assert {read_table(spark, str(tmp_path), t).count() for t in STAR_TABLES} == {
            expected
        }


def test_predictions_and_score_log_are_written_atomically(spark, tmp_path):
    output_dir = str(tmp_path)
    larger_inputs = make_inputs(spark, 2)
    predict_with(make_recency_model(1), make_inputs(spark, 1), output_dir, day(5))
    for step, expected in ((1, 1), (3, 2)):
        with interrupted(step):
            predict_with(make_recency_model(1), larger_inputs, output_dir, day(5))
        predictions = read_csv(
            spark, layout.get_predictions_dir(output_dir), PREDICTIONS
        )
        assert (
            predictions.count()
            == read_table(spark, output_dir, SCORE_LOG).count()
            == expected
        )


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (
            log_scores,
            lambda spark, output_dir: read_table(spark, output_dir, SCORE_LOG),
        ),
        (publish_runs, read_run_predictions),
    ],
    ids=["logged", "published"],
)
def test_runs_survive_failed_overwrite_and_support_rollback(
    spark, tmp_path, write, read
):
    output_dir = str(tmp_path)
    old_scores = [("a", 0.1), ("b", 0.2)]
    write(make_score_log(spark), output_dir)
    assert read(spark, output_dir).isEmpty()
    write(make_score_log(spark, a=0.1, b=0.2), output_dir)
    snapshot_df = read(spark, output_dir)
    updates_df = make_score_log(spark, b=0.8, c=0.9)
    with pytest.raises(Exception, match="broken"):
        write(with_task_failure(updates_df), output_dir)
    with interrupted(0):
        write(updates_df, output_dir)
    assert collect_scores_by_model(read(spark, output_dir)) == old_scores

    write(updates_df, output_dir)
    assert collect_scores_by_model(read(spark, output_dir)) == [
        ("a", 0.1),
        ("b", 0.8),
        ("c", 0.9),
    ]
    assert collect_scores_by_model(snapshot_df) == old_scores
    VersionedFolder(spark, str(next(tmp_path.iterdir()))).roll_back()
    assert collect_scores_by_model(read(spark, output_dir)) == old_scores


def test_unversioned_run_folders_are_read_until_overwritten(spark, tmp_path):
    log_scores(make_score_log(spark, a=0.1, b=0.2), str(tmp_path / "source"))
    for name, path in resolve_part_paths(
        spark, str(tmp_path / "source/score_log.parquet")
    ).items():
        shutil.copytree(path, tmp_path / "score_log.parquet" / name)
    log_scores(make_score_log(spark, b=0.8), str(tmp_path))
    assert collect_scores_by_model(read_table(spark, str(tmp_path), SCORE_LOG)) == [
        ("a", 0.1),
        ("b", 0.8),
    ]


def test_interrupted_backfill_preserves_existing_cutoffs(spark, tmp_path):
    def count_rows_by_cutoff():
        return dict(
            read_backfill(spark, output_dir)
            .groupBy("cutoff")
            .agg(F.count("*"))
            .collect()
        )

    output_dir = str(tmp_path)
    cutoffs = [day(5), day(6)]
    with pytest.raises(FileNotFoundError):
        count_rows_by_cutoff()
    backfill_features(make_inputs(spark, 1), output_dir, cutoffs)
    with interrupted(0):
        backfill_features(make_inputs(spark, 2), output_dir, cutoffs, redo=True)
    assert count_rows_by_cutoff() == {day(5): 1, day(6): 1}
    assert backfill_features(
        make_inputs(spark, 0), output_dir, [day(6)], redo=True
    ).isEmpty()
    assert count_rows_by_cutoff() == {day(5): 1}


def test_dashboard_publishes_no_panels_when_last_step_fails(
    spark, odd_dir, tmp_path, monkeypatch
):
    store = ReportStore(spark, str(tmp_path / "dashboard"))
    store.save("metrics", spark.range(1))
    monkeypatch.setattr(
        dashboard, "headline_figures", lambda scores, _: with_task_failure(scores)
    )
    with pytest.raises(Exception, match="broken"):
        dashboard.build_dashboard(spark, odd_dir, str(tmp_path))
    assert store.load("metrics").columns == ["id"] and store.load("roc_curve") is None
