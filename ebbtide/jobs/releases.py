"""Releases: a model, its reports and its predictions, published atomically.

Each release has its own output directory, named by a checksum of its inputs and settings. It is
staged step by step, invisible to readers, and promoted to current by a single version commit.
Publishing is idempotent: the same inputs resolve to the same directory and only missing steps run,
so a retry either completes an interrupted release or is a no-op.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.jobs import layout
from ebbtide.jobs.inputs import Inputs
from ebbtide.jobs.predict import predict_with
from ebbtide.jobs.train import log_results, measure_drift, build_training_reports
from ebbtide.jobs.tune import tuned_params
from ebbtide.models.boosting import DistributedTraining
from ebbtide.models.classifier import DEFAULT_PARAMS, ChurnModel, fit_classifier
from ebbtide.models.trees import BoostingParams
from ebbtide.operators.blocks import FeatureBlock
from ebbtide.operators.datasets import DEFAULT_DATASET, DatasetSpec, training_data
from ebbtide.sources.csv_folders import read_csv
from ebbtide.sources.reports import ReportStore
from ebbtide.sources.schemas import PREDICTIONS
from ebbtide.sources.versions import VersionedFolder, resolve_content_path
from ebbtide.storage import join_path

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    "release_no int, cutoff timestamp_ntz, n_train bigint, n_test bigint, baseline_roc_auc double, "
    "roc_auc double, n_predictions bigint, high_risk bigint"
)

_RELEASE_PART = "release"


@dataclass(frozen=True)
class Release:
    """An immutable published release, unaffected by later publishes or rollbacks."""

    spark: SparkSession
    number: int
    folder: str

    @property
    def reports(self) -> ReportStore:
        """The release's nine training reports, including any failed quality gates."""
        return layout.reports(self.spark, self.folder)

    def model(self, blocks: Sequence[FeatureBlock] | None = None) -> ChurnModel:
        """Load the release's model. See :meth:`ChurnModel.load` for ``blocks``."""
        return ChurnModel.load(self.spark, layout.get_model_dir(self.folder), blocks)

    def predictions(self) -> DataFrame:
        """Read the release's per-customer predictions."""
        return read_csv(
            self.spark, layout.get_predictions_dir(self.folder), PREDICTIONS
        )

    def summary(self) -> dict:
        """Build a ``SUMMARY_SCHEMA`` record from the model, reports and predictions."""
        model = self.model()
        metrics = {row.predictor: row for row in self.reports.load("metrics").collect()}
        count_exprs = [F.count("*"), F.count_if(F.col("risk_bucket") == "high")]
        n_predictions, n_high_risk = self.predictions().agg(*count_exprs).first()
        return {
            "release_no": self.number,
            "cutoff": model.cutoff,
            "n_train": model.n_train,
            "n_test": metrics["baseline"].n_samples,
            "baseline_roc_auc": metrics["baseline"].roc_auc,
            "roc_auc": metrics["model"].roc_auc,
            "n_predictions": n_predictions,
            "high_risk": n_high_risk,
        }


@dataclass(frozen=True)
class ReleaseStore:
    """A directory that stores all releases and tracks the current one."""

    spark: SparkSession
    folder: str

    def releases(self) -> list[Release]:
        """Return all releases, numbered from 1 in order of first publication."""
        versions = VersionedFolder(self.spark, self.folder)
        paths = (
            versions.paths(version).get(_RELEASE_PART) for version in versions.history()
        )
        release_dirs = dict.fromkeys(filter(None, paths))
        return [Release(self.spark, *entry) for entry in enumerate(release_dirs, 1)]

    def current(self) -> Release | None:
        """Return the current release, or ``None`` if none has been published yet."""
        current_dir = (
            VersionedFolder(self.spark, self.folder).paths().get(_RELEASE_PART)
        )
        return next(
            (release for release in self.releases() if release.folder == current_dir),
            None,
        )

    def roll_back(self) -> Release:
        """Restore the previously current release without refitting."""
        VersionedFolder(self.spark, self.folder).roll_back()
        return self.current()

    def publish(
        self,
        inputs: Inputs,
        spec: DatasetSpec = DEFAULT_DATASET,
        params: BoostingParams | None = None,
        thresholds: Mapping[str, float] | None = None,
        blocks: Sequence[FeatureBlock] = (),
        on_step: Callable[[str], None] = lambda step: log.info(
            "release step done: %s", step
        ),
    ) -> Release:
        """Train, build reports and score, then promote the release even if quality gates fail.

        ``params`` falls back to the tuned parameters in the store's directory, then the defaults.
        ``on_step`` is called after each of ``model``, ``reports`` and ``predictions`` is written.
        Any error, including one from the callback, leaves the previous release current and this
        one resumable.
        """
        spark = self.spark
        spec = spec.with_blocks(self.spark, blocks)
        params = params or tuned_params(spark, self.folder) or DEFAULT_PARAMS
        data = training_data(*inputs, spec)
        settings = [
            asdict(params),
            spec.period_days,
            spec.features.describe(),
            thresholds or {},
        ]
        checksum = _checksum(settings, data.augmented, data.labelled, inputs.customers)
        release_dir = join_path(self.folder, "releases", checksum)

        if not resolve_content_path(spark, layout.get_model_dir(release_dir)):
            method = DistributedTraining(
                progress_dir=layout.get_checkpoint_dir(release_dir)
            )
            fitted_model = fit_classifier(data.augmented, params, spec, method=method)
            replace(fitted_model, cutoff=data.cutoff).save(
                spark, layout.get_model_dir(release_dir)
            )
            on_step("model")
        model = ChurnModel.load(
            spark, layout.get_model_dir(release_dir), spec.features.blocks
        )
        if (store := layout.reports(spark, release_dir)).load("gates") is None:
            drift = measure_drift(data, spec)
            store.save_all(
                build_training_reports(model, data, inputs.customers, drift, thresholds)
            )
            log_results(store)
            on_step("reports")
        if not resolve_content_path(spark, layout.get_predictions_dir(release_dir)):
            predict_with(model, inputs, release_dir)
            on_step("predictions")

        versions = VersionedFolder(spark, self.folder)
        if versions.paths().get(_RELEASE_PART) != release_dir:
            with versions.update() as draft:
                draft.assign(_RELEASE_PART, release_dir)
        return self.current()


def _checksum(settings: list, *tables: DataFrame) -> str:
    """Return a deterministic checksum of the settings and tables, independent of row order."""
    fingerprints = [
        df.agg(
            F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
        ).first()
        for df in tables
    ]
    payload = json.dumps([settings, fingerprints], sort_keys=True, default=str)
    return sha256(payload.encode()).hexdigest()[:24]
