"""Scoring of a request stream, using point-in-time customer features for each request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbtide.jobs import layout
from ebbtide.jobs.inputs import Inputs
from ebbtide.models.classifier import ChurnModel
from ebbtide.operators.feature_store import FeatureStore
from ebbtide.operators.metrics import SCORE
from ebbtide.operators.risk import as_predictions
from ebbtide.sources.incremental import AppendedTable
from ebbtide.sources.schemas import FEATURE_REQUESTS
from ebbtide.storage import join_path, materialize
from ebbtide.streaming.files import FileStream, start


class RequestScoring:
    """Predictions under ``output_dir/request_scoring``, from the model saved in ``output_dir``.

    Orders are read once, when the job is created. A batch reads only its customers' aggregates.
    Feature blocks need a cutoff shared across customers, so a model that uses them is rejected.
    """

    def __init__(self, inputs: Inputs, output_dir: str):
        spark = inputs.customers.sparkSession
        self.model = ChurnModel.load(spark, layout.get_model_dir(output_dir), blocks=())
        self.folder = join_path(output_dir, "request_scoring")
        schema = f"{FEATURE_REQUESTS.schema}, scored boolean, {SCORE} double, risk_bucket string"
        answers_folder = join_path(self.folder, "answers")
        self.answers = AppendedTable(
            spark, answers_folder, schema, lookup_key=["request_id"]
        )
        self.store = FeatureStore(*inputs)

    def start(self, requests: FileStream, every: str | None = None) -> StreamingQuery:
        """Start or resume scoring a stream of requests."""
        return start(requests, self.handle_batch, self.folder, every)

    def read(self) -> DataFrame:
        """Return one result per processed request; ``scored`` is false if there was no history."""
        return self.answers.read()

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score the requests in ``batch_df`` that have not been processed yet."""
        if self.answers.holds(batch_id):
            return
        min_id, max_id = batch_df.agg(F.min("request_id"), F.max("request_id")).first()
        in_range = F.col("request_id").between(min_id, max_id)
        processed_df = self.answers.candidates(batch_df).filter(in_range)
        requests_df = materialize(
            batch_df.distinct().join(processed_df, "request_id", "left_anti")
        )

        features_df = self.store.request_features(requests_df, self.model.features)
        scores_df = self.model.score(features_df).select("request_id", SCORE)
        results_df = requests_df.join(scores_df, "request_id", "left")
        self.answers.add(
            as_predictions(results_df.withColumn("scored", F.isnotnull(SCORE))),
            batch_id,
        )
