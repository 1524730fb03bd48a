"""Market regime jobs: fit and apply hidden Markov models, and summarize forecast run regimes.

The models take three inputs per bar: the close's percent change, its 24-bar volatility and the
24-bar volume momentum. A bar is usable if all three are finite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, col, desc, lit, row_number

from wickline.functions.values import all_finite
from wickline.models.baum_welch import BaumWelch
from wickline.models.regime_fitting import fit_regime_model, update_regime_model
from wickline.models.regime_model import (
    MODEL_SCHEMA,
    RegimeModel,
    load_regime_model,
    load_regime_models,
)
from wickline.models.regime_per_series import fit_regime_models
from wickline.models.regime_scoring import (
    decode_regimes,
    filter_regimes,
    log_likelihoods,
)
from wickline.operators import regimes
from wickline.operators.features import MODEL_INPUT_NAMES as INPUTS
from wickline.operators.scaling import NoUsableRows, fit_scaler, standardize
from wickline.plans.inputs import load_model_bars
from wickline.session import materialize, create_small_df
from wickline.sources.store import JobOutputs
from wickline.sources.tables import (
    CANDLE_ID_COLUMNS,
    FORECAST_ID_COLUMNS,
    SERIES_KEYS,
    read_table,
    load_run_bars,
)


def standardize_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler to each series' usable bars and apply it to all its bars. Writes `scalers`."""
    bars, timeline = load_model_bars(spark, data_dir)
    outputs = JobOutputs(spark, output_dir, "standardize_inputs")
    scalers = outputs.write("scalers", fit_scaler(bars, SERIES_KEYS, INPUTS))
    if scalers.isEmpty():
        raise NoUsableRows(INPUTS)
    scaled_columns = ("z_change", "z_volatility", "z_momentum")
    return standardize(bars, timeline, scalers, INPUTS, scaled_columns).select(
        *CANDLE_ID_COLUMNS, *INPUTS, all_finite(INPUTS).alias("usable"), *scaled_columns
    )


def regime_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    min_bars: int = 100,
    n_states: int = 3,
) -> DataFrame:
    """Fit a regime model per series, and label its bars with regime, duration and type.

    Series with fewer than `min_bars` usable bars get no model. Writes `series_models` (scaler
    and parameters), `regime_summary` and `regime_bars`.
    """
    outputs = JobOutputs(spark, output_dir, "regime_table")
    bars, timeline = load_model_bars(spark, data_dir)
    bars = materialize(bars)
    scalers = materialize(fit_scaler(bars, SERIES_KEYS, INPUTS))
    if scalers.isEmpty():
        raise NoUsableRows(INPUTS)
    settings = BaumWelch(n_states=n_states, seed=seed)
    eligible_scalers = scalers.where(col("n_rows") >= min_bars)
    models = fit_regime_models(bars, timeline, INPUTS, eligible_scalers, settings)
    models = outputs.write("series_models", models)

    labelled = materialize(decode_regimes(bars, timeline, INPUTS, per_series=models))
    summary = outputs.write(
        "regime_summary", regimes.summarize_regimes(labelled, timeline)
    )
    with_duration = regimes.add_regime_duration(labelled, timeline)
    regime_bars = regimes.add_regime_type(with_duration, timeline, summary).select(
        *CANDLE_ID_COLUMNS,
        all_finite(INPUTS).alias("usable"),
        *("regime", "regime_stability", "regime_duration", "regime_type"),
    )
    return outputs.write("regime_bars", regime_bars)


def regime_model_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    n_states: int = 3,
) -> DataFrame:
    """Fit one pooled regime model on all series, and return its parameters.

    Writes the model and its scaler to `regime_models`, and the fit history to `regime_fit_log`.
    """
    settings = BaumWelch(n_states=n_states, seed=seed)
    bars, timeline = load_model_bars(spark, data_dir)
    model, history = fit_regime_model(materialize(bars), timeline, INPUTS, settings)
    outputs = JobOutputs(spark, output_dir, "regime_model_fit")
    model_df = write_regime_model(outputs, "pooled", model, history)
    return _list_parameters(model_df).withColumn("log_likelihood", lit(history[-1]))


def regime_model_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "three_state",
    iterations: int = 5,
) -> DataFrame:
    """Continue training a stored regime model on all candles, and return its new parameters.

    Writes the model to `regime_models`, and the fit history to `regime_fit_log`.
    """
    initial_model = load_stored_regime_model(spark, data_dir, model_name)
    model, history = update_regime_model(
        *load_model_bars(spark, data_dir), INPUTS, initial_model, iterations
    )
    outputs = JobOutputs(spark, output_dir, "regime_model_update")
    return _list_parameters(write_regime_model(outputs, model_name, model, history))


def regime_decode(
    spark: SparkSession, data_dir: str, model_name: str = "three_state"
) -> DataFrame:
    """Label every bar with its most likely regime: once over usable bars, once over all bars."""
    model = load_stored_regime_model(spark, data_dir, model_name)
    bars, timeline = load_model_bars(spark, data_dir)
    labelled = decode_regimes(
        timeline.pinned(bars.drop("close")), timeline, INPUTS, model
    )
    return labelled.select(
        *CANDLE_ID_COLUMNS, "regime", "regime_pred", "regime_stability"
    )


def regime_filter(
    spark: SparkSession, data_dir: str, model_name: str = "three_state"
) -> DataFrame:
    """Label every usable bar with the most likely regime as of its close.

    Unlike `regime_decode`, this uses no later bars, so it has no look-ahead bias.
    """
    model = load_stored_regime_model(spark, data_dir, model_name)
    bars, timeline = load_model_bars(spark, data_dir)
    labelled = filter_regimes(bars.drop("close"), timeline, INPUTS, model)
    return labelled.select(*CANDLE_ID_COLUMNS, "regime", "probability")


def regime_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored regime model by log-likelihood, and flag the best for each series.

    Ties are broken by fewest states, then by model name.
    """
    models = load_regime_models(
        read_table(spark, data_dir, "regime_models"), len(INPUTS)
    )
    scores = log_likelihoods(*load_model_bars(spark, data_dir), INPUTS, models)
    tiebreaker = array_position(
        lit(list(models)).cast("array<string>"), col("model_name")
    )
    rank_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        desc("log_likelihood"), tiebreaker
    )
    return scores.withColumn("is_best", row_number().over(rank_window) == 1)


def regime_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many bars each forecast run has spent in its current regime."""
    with_duration = regimes.add_regime_duration(*load_run_bars(spark, data_dir))
    return with_duration.select(*FORECAST_ID_COLUMNS, "regime", "regime_duration")


def regime_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each regime of each run, and classify it as bull, bear or choppy.

    Writes `regime_summary`.
    """
    summary = regimes.summarize_regimes(*load_run_bars(spark, data_dir))
    return JobOutputs(spark, output_dir, "regime_stats").write(
        "regime_summary", summary
    )


def regime_stats_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize and classify regimes from consecutive bars only, ignoring returns across gaps."""
    return regimes.summarize_regimes(*load_run_bars(spark, data_dir), contiguous=True)


def regime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's bars in bull, bear and choppy markets."""
    bars, timeline = load_run_bars(spark, data_dir)
    return regimes.type_distribution(
        regimes.summarize_regimes(bars, timeline), timeline
    )


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the transition probabilities between each run's regimes."""
    return regimes.count_transitions(*load_run_bars(spark, data_dir))


def load_stored_regime_model(
    spark: SparkSession, data_dir: str, name: str
) -> RegimeModel:
    """Load a model from the `regime_models` table and validate that it takes three inputs."""
    return load_regime_model(
        read_table(spark, data_dir, "regime_models"), name, len(INPUTS)
    )


def write_regime_model(
    outputs: JobOutputs,
    name: str,
    model: RegimeModel,
    history: Sequence[float],
    inputs: Sequence[str] = INPUTS,
) -> DataFrame:
    """Write a model and its input names to `regime_models`, and its history to `regime_fit_log`."""
    log_rows = [
        {"iteration": n, "log_likelihood": value} for n, value in enumerate(history)
    ]
    log_df = create_small_df(
        outputs.spark, log_rows, "iteration int, log_likelihood double"
    )
    outputs.write("regime_fit_log", log_df)
    model_df = create_small_df(outputs.spark, [model.to_row(name)], MODEL_SCHEMA)
    return outputs.write("regime_models", model_df, {"inputs": list(inputs)})


def _list_parameters(model: DataFrame) -> DataFrame:
    """Unpivot a model to one row per parameter, state and slot (index in the state's values)."""
    stack_expr = """stack(4, 'start', start_probs, 'transition', transitions, 'mean', means,
        'covariance', covariances) as (parameter, estimates)"""
    return (
        model.selectExpr("n_states", stack_expr)
        .selectExpr(
            "parameter",
            "size(estimates) div n_states as slots",
            "posexplode(estimates) as (place, estimate)",
        )
        .selectExpr(
            "parameter",
            "int(place div slots) as state",
            "int(place % slots) as slot",
            "estimate",
        )
    )
