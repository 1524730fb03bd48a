"""Price forecasting from 24-bar windows: sample generation, training, scoring and evaluation."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lead

from wickline.functions.times import period_start
from wickline.models import linear
from wickline.models.forecasting import TRAIN, VALIDATION, add_forecasts
from wickline.models.network import WEIGHTS_SCHEMA, Network, load_network
from wickline.models.recipes import Recipe, recipe_named
from wickline.models.training import N_SHARDS, training_set
from wickline.operators import sequences
from wickline.operators.features import MODEL_INPUT_NAMES as INPUTS
from wickline.operators.indicators import add_indicators, lookback, output_names
from wickline.operators.running import next_value, previous_value
from wickline.operators.scaling import NoUsableRows
from wickline.operators.selection import best_features
from wickline.operators.sequences import WINDOW_BARS
from wickline.operators.timeline import Timeline
from wickline.plans.inputs import NETWORK_ROW_WEIGHT, load_model_bars
from wickline.session import (
    run_concurrently,
    materialize,
    passing_checkpoints,
    create_small_df,
)
from wickline.sources.feature_table import CANDLE_FEATURES
from wickline.sources.journal import Journal
from wickline.sources.store import JobOutputs
from wickline.sources.tables import (
    CANDLE_ID_COLUMNS,
    RUN_KEYS,
    load_candle_bars,
    read_table,
    load_run_bars,
)

log = logging.getLogger(__name__)

# Exclude volatility: it is proportional to Bollinger Band width, so their scores would tie.
CANDIDATE_FEATURES = tuple(
    name for name in output_names(CANDLE_FEATURES) if "_volatility_" not in name
)

_LOSS_SCHEMA = """network string, epoch int, n_samples long, training_loss double,
    validation_loss double, kept boolean"""
_LINEAR_MODEL_SCHEMA = (
    "inputs array<string>, window_bars int, intercept double, weights array<double>"
)
_LINEAR_ERRORS_SCHEMA = "split string, n_samples long, mse double, naive_mse double"


def sequence_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair each close with the inputs of the preceding 24 bars, using only bars with open interest.

    Writes `samples`.
    """
    windows = sequences.collect_windows(
        *_load_bars_with_open_interest(spark, data_dir), INPUTS
    )
    samples = windows.selectExpr(
        *CANDLE_ID_COLUMNS, "window_start", "inputs", "close as target"
    )
    return JobOutputs(spark, output_dir, "sequence_windows").write("samples", samples)


def sequence_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one scaler per series over all its windows. Writes `window_scalers`."""
    scalers = sequences.fit_window_scaler(
        *_load_bars_with_open_interest(spark, data_dir), INPUTS
    )
    return JobOutputs(spark, output_dir, "sequence_scaler").write(
        "window_scalers", scalers
    )


def chronological_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each series' samples chronologically into 80% training and 20% validation.

    Writes `sample_splits`, partitioned by split.
    """
    samples = _split_samples(*_load_bars_with_open_interest(spark, data_dir)).where(
        "has_window"
    )
    sample_splits = samples.select(*CANDLE_ID_COLUMNS, "sample_no", "split")
    outputs = JobOutputs(spark, output_dir, "chronological_split")
    return outputs.write("sample_splits", sample_splits, partition_by=["split"])


def select_k_best(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Select the `k` features most strongly associated with the next close, per series."""
    bars, timeline = load_candle_bars(spark, data_dir)

    def add_target_and_features(df: DataFrame, block_timeline: Timeline) -> DataFrame:
        with_target = df.withColumn("target", lead("close").over(block_timeline.window))
        return add_indicators(with_target, block_timeline, CANDLE_FEATURES)

    features = timeline.rolling(
        bars, add_target_and_features, before=lookback(CANDLE_FEATURES), after=1
    )
    return best_features(features, timeline.keys, CANDIDATE_FEATURES, "target", k)


def forecaster_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one linear forecaster on the training samples of all series, and score every sample.

    Writes the model to `linear_model` and its MSE on both splits to `linear_errors`.
    """
    mark_windows = partial(sequences.mark_windows, inputs=INPUTS)
    bars, timeline = load_model_bars(spark, data_dir, on_windows=mark_windows)
    is_sample = "has_window and close_pct_change is not null"
    bars = materialize(sequences.split_chronologically(bars, timeline, is_sample))
    gram_by_fold = linear.compute_gram_by_split(bars, timeline, INPUTS)
    if TRAIN not in gram_by_fold:
        raise NoUsableRows(INPUTS)
    model = gram_by_fold[TRAIN].best_model()

    parameters = {"intercept": model.intercept, "weights": model.weights}
    model_row = {"inputs": INPUTS, "window_bars": WINDOW_BARS, **parameters}
    errors = [
        {
            "split": split,
            "n_samples": gram_by_fold[fold].n_samples,
            **_compute_errors(gram_by_fold[fold], model),
        }
        for split, fold in (("train", TRAIN), ("validation", VALIDATION))
    ]
    log.info("Linear forecaster: %s", errors)
    JobOutputs(spark, output_dir, "forecaster_linear").write_all(
        linear_model=create_small_df(spark, [model_row], _LINEAR_MODEL_SCHEMA),
        linear_errors=create_small_df(spark, errors, _LINEAR_ERRORS_SCHEMA),
    )
    scored = add_forecasts(bars, timeline, INPUTS, model).where("split is not null")
    return scored.select(*CANDLE_ID_COLUMNS, "close", "split", "forecast")


def walk_forward_forecast(
    spark: SparkSession, data_dir: str, min_train_samples: int = 1_000
) -> DataFrame:
    """Evaluate the linear forecaster out of sample, refitting weekly on an expanding window."""
    bars, timeline = load_model_bars(spark, data_dir)
    bars_with_week = bars.withColumn("week_start", period_start("start_time", "1w"))
    folds = linear.walk_forward(bars_with_week, timeline, INPUTS, fold="week_start")
    eligible_folds = folds.where(col("n_train") >= max(min_train_samples, 1))
    return eligible_folds.withColumnRenamed("fold", "week_start")


def forecaster_fit_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    recipe: str = "enhanced",
    epochs: int = 0,
    window_bars: int = WINDOW_BARS,
    target: str = "close",
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Train a recurrent forecaster with early stopping, and score the bars with open interest.

    Writes per-epoch losses to `training_log` and the model to `network_weights`, whose first layer
    is the scaler and whose metadata lists the inputs. Forecasts use the persisted weights.
    `epochs` overrides the recipe's epoch limit, `target` is the candle column to forecast, and
    `n_shards` is the number of parallel training tasks. Rerunning with the same `output_dir`
    resumes after the last completed epoch.
    """
    outputs = JobOutputs(spark, output_dir, "forecaster_fit_score")
    bars, timeline = load_model_bars(
        spark, data_dir, flag_open_interest=True, keep=[target]
    )
    bars = materialize(bars)
    samples = _split_samples(bars.where("oi_available = 1"), timeline, window_bars)
    bars_without_oi = bars.where("oi_available = 0")
    bars = samples.select(*bars.columns, "split").unionByName(
        bars_without_oi, allowMissingColumns=True
    )
    bars = materialize(bars)
    has_open_interest = "oi_available = 1"
    recipes = {recipe: recipe_named(recipe, epochs)}
    config = TrainingConfig(INPUTS, window_bars, target, seed, n_shards)
    weights, _ = config.train_and_store(
        outputs, bars.where(has_open_interest), timeline, recipes
    )
    network = load_network(weights, recipe, len(INPUTS))
    scored = add_forecasts(
        bars,
        timeline,
        INPUTS,
        network,
        has_open_interest,
        length=window_bars,
        target=target,
    )
    return scored.selectExpr(
        *CANDLE_ID_COLUMNS,
        target,
        "split",
        "forecast is not null as scored",
        "forecast",
    )


@passing_checkpoints()
def lstm_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    recipes: Sequence[str] = ("basic", "enhanced"),
    epochs: int = 0,
    window_bars: int = WINDOW_BARS,
    target: str = "close",
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Train the basic and stacked LSTMs on samples from all series, and return per-epoch losses.

    Writes `network_weights`, in the format the scoring jobs read, and `training_log`, where `kept`
    marks the epoch whose weights were saved. `epochs` overrides the recipes' epoch limits, `target`
    is the candle column to forecast, and `n_shards` is the number of parallel training tasks.
    Rerunning with the same `output_dir` resumes after the last completed epoch.
    """
    outputs = JobOutputs(spark, output_dir, "lstm_training")
    recipes_by_name = {name: recipe_named(name, epochs) for name in recipes}
    bars, timeline = _load_bars_with_open_interest(spark, data_dir, target)
    samples = materialize(_split_samples(bars, timeline, window_bars))
    config = TrainingConfig(INPUTS, window_bars, target, seed, n_shards)
    _, losses = config.train_and_store(outputs, samples, timeline, recipes_by_name)
    return losses


def lstm_score_basic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast every bar's close with the stored single-layer LSTM. Writes `basic_forecasts`."""
    return score_stored_network(spark, data_dir, "basic", output_dir)


def lstm_score_enhanced(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast every bar's close with the stored stacked LSTM. Writes `enhanced_forecasts`."""
    return score_stored_network(spark, data_dir, "enhanced", output_dir)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's MSE against a naive last-close baseline, and its directional hit rate."""
    bars, timeline = load_run_bars(spark, data_dir)
    with_adjacent_closes = timeline.running(
        bars, before=previous_value("close"), after=next_value("close")
    )
    errors = with_adjacent_closes.selectExpr(
        *RUN_KEYS,
        "if(before is null, null, nanvl(forecast, null) - close) as error",
        "if(error is null, null, before - close) as naive_error",
        "sign(error) * sign(after - close) as agreement",
    )
    return errors.groupBy(*RUN_KEYS).agg(
        expr("count(error) as n_scored"),
        expr("avg(error * error) as mse"),
        expr("avg(naive_error * naive_error) as naive_mse"),
        expr("count_if(agreement != 0) as n_calls"),
        expr(
            "try_divide(count_if(agreement > 0), count_if(agreement != 0)) as hit_rate"
        ),
    )


def load_stored_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    """Load a network from `network_weights` and validate that it takes the three model inputs."""
    return load_network(
        read_table(spark, data_dir, "network_weights"), name, len(INPUTS)
    )


def score_stored_network(
    spark: SparkSession, data_dir: str, name: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast every bar's close with a stored network. Writes `<name>_forecasts`."""
    network = load_stored_network(spark, data_dir, name)
    score_fn = partial(add_forecasts, inputs=INPUTS, model=network, drop=INPUTS)
    scored, _ = load_model_bars(
        spark, data_dir, row_weight=NETWORK_ROW_WEIGHT, on_windows=score_fn
    )
    forecasts = scored.select(*CANDLE_ID_COLUMNS, "forecast")
    return JobOutputs(spark, output_dir, "network_scores").write(
        f"{name}_forecasts", forecasts
    )


class TrainingConfig(NamedTuple):
    """Settings that, with the samples and recipe, determine a network. Stored with the weights."""

    inputs: Sequence[str]
    window_bars: int = WINDOW_BARS
    target: str = "close"
    seed: int = 0
    n_shards: int = N_SHARDS

    def train_and_store(
        self,
        outputs: JobOutputs,
        bars: DataFrame,
        timeline: Timeline,
        recipes: Mapping[str, Recipe],
        scalers: DataFrame | None = None,
        input_columns: Sequence[str] | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Train on bars that have a `split` column, resuming from the journal of `outputs`.

        Writes and returns `network_weights` and `training_log`. Pass `input_columns` if some inputs
        are packed into array columns. Recipes are trained concurrently because a single recipe
        leaves cores idle while it waits for its slowest shard.
        """
        dataset_args = scalers, self.window_bars, self.target, self.n_shards
        with training_set(
            bars, timeline, input_columns or self.inputs, *dataset_args
        ) as dataset:
            train_fn = partial(
                dataset.train, seed=self.seed, journal=Journal.of(outputs)
            )
            results = run_concurrently(outputs.spark, train_fn, recipes.values())
        weight_rows, loss_rows = [], []
        for name, (network, history) in zip(recipes, results):
            weight_rows += network.to_rows(name)
            loss_rows += [{"network": name, **epoch._asdict()} for epoch in history]
        losses = outputs.write(
            "training_log", create_small_df(outputs.spark, loss_rows, _LOSS_SCHEMA)
        )
        weights = create_small_df(outputs.spark, weight_rows, WEIGHTS_SCHEMA)
        return outputs.write("network_weights", weights, self._asdict()), losses


def _load_bars_with_open_interest(
    spark: SparkSession, data_dir: str, target: str = "close"
) -> tuple[DataFrame, Timeline]:
    """Load the bars that have open interest.

    Inputs are computed on all bars before filtering, but windows span the gaps the filter leaves.
    """
    bars, timeline = load_model_bars(
        spark, data_dir, flag_open_interest=True, keep=[target]
    )
    return timeline.pinned(bars.where("oi_available = 1")), timeline


def _split_samples(
    bars: DataFrame, timeline: Timeline, window_bars: int = WINDOW_BARS
) -> DataFrame:
    flagged_bars = sequences.mark_windows(bars, timeline, INPUTS, window_bars)
    return sequences.split_chronologically(flagged_bars, timeline, "has_window")


def _compute_errors(
    gram: linear.GramMatrix, model: linear.LinearForecaster
) -> dict[str, float]:
    return {
        "mse": gram.mean_squared_error(model),
        "naive_mse": gram.mean_squared_error(),
    }
