"""Labelled datasets for model training, tuning and testing."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide import config
from ebbtide.functions.timestamps import timestamp
from ebbtide.operators.activity import order_span_aggregates
from ebbtide.operators.blocks import FeatureBlock
from ebbtide.operators.cleaning import OrderHistory
from ebbtide.operators.features import DEFAULT_FEATURES, FeatureSpec, history_snapshots
from ebbtide.operators.labels import churn_labels, label_summary, window_labels
from ebbtide.operators.splits import interleaved_split, ordered_holdout
from ebbtide.storage import materialize

log = logging.getLogger(__name__)

# Minimum row count per role. Smaller folds are skipped.
MIN_FOLD_ROWS = {"train": 10, "validation": 5}


class NotEnoughHistory(ValueError):
    """Raised when there are too few orders, or their date range is too short, for an operation."""


@dataclass(frozen=True)
class DatasetSpec:
    """Configuration for labels, splits, snapshots and folds.

    Attributes:
        period_days: the number of days without an order that counts as churn.
        test_fraction: the fraction of customers held out from all training.
        snapshot_count: the number of historical snapshots added per training customer.
        snapshot_step_days: the number of days between snapshots.
        fold_count: the number of walk-forward folds for tuning.
        features: the feature definitions.
        fold_anchor: with ``cutoff``, a fold's label window starts at its cutoff. ``last_order``
            shifts it back to end at the last order inside it, like the main label. Use that only
            to compare with results computed that way, since the window can overlap the features.
    """

    period_days: int = config.CHURN_PERIOD_DAYS
    test_fraction: float = config.TEST_FRACTION
    snapshot_count: int = config.SNAPSHOT_COUNT
    snapshot_step_days: int = config.SNAPSHOT_STEP_DAYS
    fold_count: int = config.FOLD_COUNT
    features: FeatureSpec = DEFAULT_FEATURES
    fold_anchor: Literal["cutoff", "last_order"] = "cutoff"

    def with_blocks(
        self, spark: SparkSession, blocks: Sequence[FeatureBlock]
    ) -> DatasetSpec:
        """Return a copy of this spec with the features from ``blocks`` appended."""
        return replace(self, features=self.features.with_blocks(spark, blocks))


DEFAULT_DATASET = DatasetSpec()


class TrainingData(NamedTuple):
    """The materialized result of :func:`training_data`, and the cutoff of its labelled rows."""

    labelled: DataFrame
    augmented: DataFrame
    cutoff: datetime | None

    @property
    def test(self) -> DataFrame:
        """The labelled rows of the held-out test customers."""
        return self.labelled.filter(F.col("split_name") == "test")


class Fold(NamedTuple):
    """The time boundaries of one walk-forward fold."""

    fold: int
    usable_start: datetime
    usable_end: datetime
    cutoff: datetime
    label_end: datetime


def snapshot_cutoffs(
    history: OrderHistory, spec: DatasetSpec = DEFAULT_DATASET
) -> dict[int, datetime]:
    """Map snapshot numbers to cutoffs, stepping back from one period before the latest order."""
    return {
        snapshot: history.cutoff(spec.period_days + snapshot * spec.snapshot_step_days)
        for snapshot in range(spec.snapshot_count + 1)
        if history.latest is not None
    }


def cutoff_number(cutoffs: Mapping[int, datetime]) -> Column:
    """Return a column that maps each row's ``cutoff`` to its key in ``cutoffs``."""
    number = F.lit(None).cast("int")
    for key, cutoff in cutoffs.items():
        number = F.when(F.col("cutoff") == timestamp(cutoff), key).otherwise(number)
    return number


def split_customers(
    history: OrderHistory, customers: DataFrame, spec: DatasetSpec = DEFAULT_DATASET
) -> DataFrame:
    """Split customers with history into train and test, with their first and last order dates."""
    with_history = (
        history.orders.groupBy("customer_id")
        .agg(*order_span_aggregates())
        .filter(F.col("first_order") < timestamp(history.cutoff(spec.period_days)))
        .join(
            customers.select("customer_id", "registration_date"), "customer_id", "left"
        )
    )
    return interleaved_split(with_history, spec.test_fraction)


def labelled_snapshots(
    history: OrderHistory,
    customers: DataFrame,
    cutoffs: Iterable[datetime | None],
    spec: DatasetSpec = DEFAULT_DATASET,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Build features and labels per cutoff for customers with history, optionally in a cohort."""
    features, period = spec.features, spec.period_days
    return history_snapshots(
        history, customers, list(cutoffs), features, period, cohort
    )


def labelled_dataset(
    history: OrderHistory, customers: DataFrame, spec: DatasetSpec = DEFAULT_DATASET
) -> DataFrame:
    """Return the registration date, split, label and features of every customer with history."""
    snapshot = labelled_snapshots(
        history, customers, [history.cutoff(spec.period_days)], spec
    )
    return _split_snapshot(materialize(snapshot), spec)


def training_data(
    history: OrderHistory, customers: DataFrame, spec: DatasetSpec = DEFAULT_DATASET
) -> TrainingData:
    """Build the labelled dataset and an augmented set of its training customers at every snapshot.

    The split is made once, at snapshot 0, so no snapshot of a test customer leaks into training.
    """
    cutoffs = snapshot_cutoffs(history, spec)
    snapshots = materialize(
        labelled_snapshots(history, customers, cutoffs.values(), spec)
    )
    snapshots = snapshots.withColumn("snapshot", cutoff_number(cutoffs))
    labelled = _split_snapshot(snapshots.filter(F.col("snapshot") == 0), spec)
    augmented = materialize(
        _filter_to_training_customers(snapshots, labelled).select(
            "snapshot", "customer_id", "cutoff", "is_churned", *spec.features.names
        )
    )
    for row in sorted(label_summary(augmented, "snapshot").collect()):
        log.info(
            "snapshot %d: %d rows, churn %.4f", row.snapshot, row.n_rows, row.churn_rate
        )
    return TrainingData(labelled, augmented, cutoffs.get(0))


def place_folds(split: DataFrame, spec: DatasetSpec = DEFAULT_DATASET) -> list[Fold]:
    """Space folds evenly over the order dates of the training split from :func:`split_customers`.

    One period is reserved at the start for features, and one at the end for labels.
    """
    earliest, latest = (
        _training_rows(split).agg(F.min("first_order"), F.max("last_order")).first()
    )
    period = timedelta(days=spec.period_days)
    if earliest is None or latest - earliest <= 2 * period:
        raise NotEnoughHistory(
            f"Folds need over {2 * spec.period_days} days of training orders"
        )
    start, end = earliest + period, latest - period
    fold_ids = range(1, spec.fold_count + 1)
    cutoffs = {
        fold: start + (end - start) * fold // (spec.fold_count + 1) for fold in fold_ids
    }
    return [
        Fold(fold, start, end, cutoff, cutoff + period)
        for fold, cutoff in cutoffs.items()
    ]


def walk_forward_folds(
    history: OrderHistory, customers: DataFrame, spec: DatasetSpec = DEFAULT_DATASET
) -> DataFrame:
    """Build features, labels and ``fold_role`` for the training customers at each fold's cutoff."""
    split = split_customers(history, customers, spec)
    cutoffs = {fold.fold: fold.cutoff for fold in place_folds(split, spec)}
    cohort = _training_rows(split).select("customer_id")
    labelled = labelled_snapshots(history, customers, cutoffs.values(), spec, cohort)
    labelled = materialize(
        _anchor_labels(labelled, history.orders, cohort, cutoffs, spec)
    )
    join_keys = ["customer_id", "cutoff"]
    roles = _build_valid_folds(
        labelled.select(*join_keys, "registration_date", "is_churned"), cutoffs
    )
    return labelled.join(
        roles.select(*join_keys, "fold", "fold_role"), join_keys
    ).select(
        "fold", "customer_id", "cutoff", "fold_role", "is_churned", *spec.features.names
    )


def dataset_summary(
    history: OrderHistory, customers: DataFrame, spec: DatasetSpec = DEFAULT_DATASET
) -> DataFrame:
    """Report size and churn rate of labels, splits, snapshots and folds; builds no features."""
    split = split_customers(history, customers, spec)
    is_churned = F.col("last_order") <= timestamp(history.cutoff(spec.period_days))
    labelled_split = split.withColumn("is_churned", is_churned.cast("int"))

    snapshots = snapshot_cutoffs(history, spec)
    dataset = F.col("dataset")
    snapshot = cutoff_number(snapshots)
    # Count every row in the augmented set, and historical rows in their own snapshot as well.
    augmented = (
        _training_labels(history, split, snapshots, spec)
        .withColumn("dataset", F.explode(F.lit(["augmented", "snapshot"])))
        .filter((dataset == "augmented") | (snapshot > 0))
    )
    datasets = [
        _tag_dataset(
            churn_labels(history, spec.period_days), F.lit("labels"), F.lit(0)
        ),
        _tag_dataset(labelled_split, F.col("split_name"), F.lit(0)),
        _tag_dataset(
            augmented, dataset, F.when(dataset == "snapshot", snapshot).otherwise(0)
        ),
    ]
    try:
        cutoffs = {fold.fold: fold.cutoff for fold in place_folds(split, spec)}
        labels = _training_labels(history, split, cutoffs, spec)
        labels = _anchor_labels(
            labels, history.orders, _training_rows(split), cutoffs, spec
        )
        folds = _build_valid_folds(labels, cutoffs)
        datasets.append(
            _tag_dataset(folds, F.concat(F.lit("fold_"), "fold_role"), F.col("fold"))
        )
    except NotEnoughHistory as exc:
        log.warning("no folds to summarise: %s", exc)
    return label_summary(
        reduce(DataFrame.unionByName, datasets), "dataset", "dataset_no"
    )


def _tag_dataset(rows: DataFrame, dataset: Column, number: Column) -> DataFrame:
    return rows.select(
        dataset.alias("dataset"), number.alias("dataset_no"), "is_churned"
    )


def _training_labels(
    history: OrderHistory,
    split: DataFrame,
    cutoffs: Mapping[int, datetime],
    spec: DatasetSpec,
) -> DataFrame:
    """Return labels for the training customers who have history at each cutoff."""
    return (
        window_labels(history.orders, list(cutoffs.values()), spec.period_days)
        .join(_training_rows(split), "customer_id")
        .filter(F.col("first_order") < F.col("cutoff"))
        .select("customer_id", "registration_date", "cutoff", "is_churned")
    )


def _anchor_labels(
    rows: DataFrame,
    orders: DataFrame,
    cohort: DataFrame,
    cutoffs: Mapping[int, datetime],
    spec: DatasetSpec,
) -> DataFrame:
    """Apply ``spec.fold_anchor``, dropping customers who are ineligible at a shifted anchor."""
    if spec.fold_anchor == "cutoff":
        return rows
    period = timedelta(days=spec.period_days)
    order_date = F.col("order_date")
    last_orders = [
        F.max(F.when(order_date <= timestamp(cutoff + period), order_date)).alias(
            f"fold_{fold}"
        )
        for fold, cutoff in cutoffs.items()
    ]
    window_ends = (
        orders.groupBy("customer_id")
        .agg(*last_orders)
        .join(cohort, "customer_id", "left_semi")
        .agg(*[F.max(f"fold_{fold}") for fold in cutoffs])
        .first()
    )
    relabelled = [
        window_labels(orders, [end - period], spec.period_days).withColumn(
            "cutoff", timestamp(cutoff)
        )
        for cutoff, end in zip(cutoffs.values(), window_ends)
    ]
    labels = reduce(DataFrame.unionByName, relabelled)
    return rows.drop("is_churned").join(labels, ["customer_id", "cutoff"])


def _split_snapshot(snapshot: DataFrame, spec: DatasetSpec) -> DataFrame:
    split = interleaved_split(snapshot, spec.test_fraction)
    base_columns = ["customer_id", "registration_date", "split_name", "is_churned"]
    return split.select(*base_columns, *spec.features.names)


def _training_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split_name") == "train")


def _filter_to_training_customers(snapshots: DataFrame, split: DataFrame) -> DataFrame:
    """Filter materialized ``snapshots`` to training customers, preserving the partition count.

    By default, Spark would coalesce the partitions and sort their wide rows. Here each task holds
    only its own customer IDs, and model fits that explode the rows start from small partitions.
    """
    n_partitions = max(snapshots.rdd.getNumPartitions(), 1)
    train_ids = (
        _training_rows(split)
        .select("customer_id")
        .repartition(n_partitions, "customer_id")
    )
    repartitioned = snapshots.repartition(n_partitions, "customer_id")
    # Spark would push a semi join below this repartition and shuffle the wide rows twice.
    return repartitioned.join(train_ids.distinct().hint("shuffle_hash"), "customer_id")


def _build_valid_folds(
    labelled: DataFrame, cutoffs: Mapping[int, datetime]
) -> DataFrame:
    """Add ``fold`` and ``fold_role``, log every fold, and drop those that are too small."""
    role = F.when(F.col("held_out"), "validation").otherwise("train")
    with_folds = labelled.withColumn("fold", cutoff_number(cutoffs))
    with_roles = ordered_holdout(with_folds, ["fold"]).withColumn("fold_role", role)
    summary = label_summary(with_roles, "fold", "fold_role").collect()

    valid_folds = []
    for fold, cutoff in cutoffs.items():
        role_stats = sorted(row for row in summary if row.fold == fold)
        sizes = {row.fold_role: row.n_rows for row in role_stats}
        if all(
            sizes.get(name, 0) >= min_rows for name, min_rows in MIN_FOLD_ROWS.items()
        ):
            valid_folds.append(fold)
            churn_rates = {row.fold_role: f"{row.churn_rate:.4f}" for row in role_stats}
            log.info(
                "fold %d at %s: rows %s, churn %s", fold, cutoff, sizes, churn_rates
            )
        else:
            log.warning(
                "fold %d at %s is skipped as too small: rows %s", fold, cutoff, sizes
            )
    if not valid_folds:
        raise NotEnoughHistory(f"No fold has enough rows; each needs {MIN_FOLD_ROWS}")
    return with_roles.filter(F.col("fold").isin(valid_folds))
