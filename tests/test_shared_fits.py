"""Tests for fitting multiple models on shared training data."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ebbtide.models import fitting
from ebbtide.models.fitting import FitSpec, fit_all, to_json
from ebbtide.models.trees import BoostingParams, ForestParams

FEATURE_NAMES = [f"x{i}" for i in range(22)]
N_ROWS = 10_000
SMALL_BOOSTING_PARAMS = BoostingParams(n_trees=2)


@pytest.fixture(scope="module")
def rows(spark):
    feature_columns = {
        name: F.hash("customer_id", F.lit(name)) / 7 for name in FEATURE_NAMES
    }
    df = spark.range(N_ROWS).toDF("customer_id").withColumns(feature_columns)
    return df.withColumn("is_churned", (F.col("x0") > F.col("x1")).cast("int"))


def test_fit_input_uses_about_one_byte_per_value(spark, rows, monkeypatch):
    input_bytes = []
    original_map_batches = fitting.map_batches

    def record_input_size(partitioned_df, *args):
        input_bytes.append(partitioned_df.toArrow().nbytes)
        return original_map_batches(partitioned_df, *args)

    monkeypatch.setattr(fitting, "map_batches", record_input_size)
    assert (
        len(
            fit_all(
                rows,
                F.lit(0).cast("long"),
                [FitSpec(SMALL_BOOSTING_PARAMS)] * 3,
                FEATURE_NAMES,
                seed=1,
            )
        )
        == 3
    )
    assert input_bytes[-1] / 3 < 2 * N_ROWS * len(FEATURE_NAMES)


def test_batched_fits_match_individual_fits(rows):
    split_id = F.col("customer_id") % 2
    specs = [
        FitSpec(SMALL_BOOSTING_PARAMS, (0,)),
        FitSpec(SMALL_BOOSTING_PARAMS, (0, 1)),
        FitSpec(ForestParams(n_trees=2), (0,)),
        FitSpec(replace(SMALL_BOOSTING_PARAMS, max_rows=500), (0,)),
    ]
    batched_models = fit_all(
        rows,
        split_id,
        [*specs, FitSpec(SMALL_BOOSTING_PARAMS, (7,))],
        FEATURE_NAMES,
        seed=1,
    )
    expected_json = [
        to_json(fit_all(rows, split_id, [spec], FEATURE_NAMES, seed=1)[0])
        for spec in specs
    ]
    assert [to_json(batched_models[i]) for i in sorted(batched_models)] == expected_json
    assert len(set(expected_json)) == len(specs)
