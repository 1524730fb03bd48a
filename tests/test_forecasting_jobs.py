"""Compare the forecasting jobs with in-memory least-squares and neural network references."""

import inspect
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import SERIES_KEYS, bars_with_inputs, iter_series, iter_windows
from tests.comparison import query
from wickline.catalog import jobs
from wickline.models.linear import LinearForecaster
from wickline.operators.sequences import split_chronologically
from wickline.plans import forecasting
from wickline.sources.store import StoredTable

pytestmark = pytest.mark.jobs(
    "lstm_training",
    "forecaster_fit_score",
    "forecaster_linear",
    "walk_forward_forecast",
    "lstm_score_basic",
    "lstm_score_enhanced",
)


def build_linear_samples(data_dir):
    """Return the bars with a window and a target, their design matrix and previous closes."""
    samples = [
        sample for _, bars in iter_series(data_dir) for sample in iter_windows(bars)
    ]
    ids, windows, closes = map(
        np.array, zip(*(sample for sample in samples if sample[2] != 0))
    )
    design_matrix = np.column_stack([np.ones(len(ids)), windows.reshape(len(ids), -1)])
    return bars_with_inputs(data_dir).loc[ids], design_matrix, closes


def test_forecaster_fits_and_scores_custom_target(spark, odd_dir, tmp_path):
    options = {"recipe": "compact", "epochs": 1, "target": "high"}
    actual = forecasting.forecaster_fit_score(
        spark, odd_dir, tmp_path, **options
    ).toPandas()
    actual = actual.set_index("row_id").sort_index()
    tensors = (
        StoredTable(spark, tmp_path / "network_weights").read().toArrow().to_pylist()
    )
    highs = bars_with_inputs(str(odd_dir)).assign(close=actual.high)
    expected = brute_force.forecast_bars(
        highs, brute_force.load_network_layers(tensors, "compact")
    )
    np.testing.assert_allclose(
        actual.forecast, expected.where(highs.oi_available == 1), rtol=1e-10
    )


def assert_forecasts_out_of_sample(scored_pdf, data_dir):
    previous_close = bars_with_inputs(data_dir).groupby(SERIES_KEYS).close.shift()
    bars = scored_pdf.set_index("row_id").assign(previous=previous_close)
    holdout = bars[bars.forecast.notna()].query(
        "split == 'validation' and bar_interval == '1h'"
    )
    moves = holdout[holdout.close != holdout.previous]
    assert len(moves) >= 2000
    is_correct = np.sign(moves.forecast - moves.previous) == np.sign(
        moves.close - moves.previous
    )
    assert is_correct.mean() > 0.53
    error, naive_error = (
        (moves[name] / moves.close - 1).abs() for name in ("forecast", "previous")
    )
    assert error.median() <= 1.05 * naive_error.median()


def test_default_forecaster_predicts_direction_out_of_sample(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = forecasting.forecaster_fit_score(spark, data_dir)
    assert_forecasts_out_of_sample(scored_df.toPandas(), data_dir)


def test_compact_forecaster_is_deterministic_and_predicts_out_of_sample(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    first, second = (
        forecasting.forecaster_fit_score(session, data_dir, recipe="compact")
        .sort("row_id")
        .toPandas()
        for session in (spark, other_session)
    )
    assert first.forecast.equals(second.forecast)
    assert_forecasts_out_of_sample(first, data_dir)
