"""Technical indicators defined as SQL expressions over rolling windows.

Each factory function defines an indicator; `add_indicators` computes any number of them with one
shuffle and a few window passes. Windows are row-based, not time-based, and end at the current row:
`_24h` in a column name means 24 bars. Insufficient history or division by zero yields null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wickline.functions.values import quoted
from wickline.operators.frames import RollingStat, add_rolling_stats, sample_stddev
from wickline.operators.timeline import Timeline

# Window lengths in bars.
MOVING_AVERAGE_BARS = 20
MOMENTUM_BARS = (12, 24, 48, 96)
VOLATILITY_BARS = (24, 48, 96)
WEEK_BARS = 168


@dataclass(frozen=True)
class Lag:
    """The value of `column` lagged by `bars` rows. Renders in SQL as the lagged column's name."""

    column: str
    bars: int = 1

    def __str__(self) -> str:
        return quoted(f"_earlier_{self.column}_{self.bars}")

    @property
    def change(self) -> str:
        """SQL for the relative change from the lagged value to the current value."""
        return f"(try_divide(double({quoted(self.column)}), {self}) - 1)"


@dataclass(frozen=True)
class Indicator:
    """Named SQL output expressions and their dependencies.

    `lags` are computed first, then the per-bar `terms`, then the rolling statistics in `frames`
    (over input columns or terms), and finally the `outputs`, which may reference any of these.
    """

    outputs: Mapping[str, str]
    lags: Sequence[Lag] = ()
    terms: Mapping[str, str] = field(default_factory=dict)
    frames: Sequence[RollingStat] = ()


def lookback(indicators: Iterable[Indicator]) -> int:
    """Return the number of preceding bars that can affect a bar's indicator values."""
    lookbacks = (
        max((lag.bars for lag in indicator.lags), default=0)
        + max((stat.length - 1 for stat in indicator.frames), default=0)
        for indicator in indicators
    )
    return max(lookbacks, default=0)


def output_names(indicators: Iterable[Indicator]) -> list[str]:
    """Return the indicators' output column names, in order."""
    return [name for indicator in indicators for name in indicator.outputs]


def add_indicators(
    df: DataFrame, timeline: Timeline, indicators: Sequence[Indicator]
) -> DataFrame:
    """Add the indicators' output columns to `df`."""
    lags = dict.fromkeys(lag for indicator in indicators for lag in indicator.lags)
    terms = {
        name: sql for indicator in indicators for name, sql in indicator.terms.items()
    }
    stats = [stat for indicator in indicators for stat in indicator.frames]
    outputs = {
        name: sql for indicator in indicators for name, sql in indicator.outputs.items()
    }

    def compute_indicators(
        blocked_df: DataFrame, block_timeline: Timeline
    ) -> DataFrame:
        passthrough_cols = [
            quoted(name) for name in blocked_df.columns if name not in outputs
        ]
        lag_exprs = [
            f"lag({quoted(lag.column)}, {lag.bars}) {block_timeline.over()} as {lag}"
            for lag in lags
        ]
        blocked_df = blocked_df.selectExpr("*", *lag_exprs).selectExpr(
            "*", *_alias_formulas(terms)
        )
        return add_rolling_stats(blocked_df, block_timeline, stats).selectExpr(
            *passthrough_cols, *_alias_formulas(outputs)
        )

    return timeline.rolling(df, compute_indicators, before=lookback(indicators))


def percent_change(column: str) -> Indicator:
    """Percent change from the previous bar."""
    previous = Lag(column)
    return Indicator(
        {f"{column}_pct_change": f"100 * {previous.change}"}, lags=[previous]
    )


def moving_average(column: str, bars: int = MOVING_AVERAGE_BARS) -> Indicator:
    """Simple moving average (SMA) of the last `bars` values."""
    mean = RollingStat("mean", column, bars)
    return Indicator({f"{column}_ma_{bars}": f"{mean}"}, frames=[mean])


def rate_of_change(
    price: str = "close", lengths: Sequence[int] = MOMENTUM_BARS
) -> Indicator:
    """Rate of change (ROC): the percent change over each window length."""
    lags = [Lag(price, n) for n in lengths]
    return Indicator(
        {f"{price}_roc_{lag.bars}h": f"100 * {lag.change}" for lag in lags}, lags
    )


def relative_strength(
    price: str = "close", lengths: Sequence[int] = MOMENTUM_BARS
) -> Indicator:
    """Relative strength index (RSI) using simple moving averages. The first bar's change is 0."""
    previous = Lag(price)
    gain_col = f"_gain_{price}"
    loss_col = f"_loss_{price}"
    avg_gains = [RollingStat("mean", gain_col, n) for n in lengths]
    avg_losses = [RollingStat("mean", loss_col, n) for n in lengths]
    return Indicator(
        {
            f"{price}_rsi_{n}h": f"100 * try_divide({avg_gain}, {avg_gain} + {avg_loss})"
            for n, avg_gain, avg_loss in zip(lengths, avg_gains, avg_losses)
        },
        lags=[previous],
        terms={
            gain_col: f"greatest({quoted(price)} - {previous}, 0d)",
            loss_col: f"greatest({previous} - {quoted(price)}, 0d)",
        },
        frames=avg_gains + avg_losses,
    )


def bollinger_bands(
    price: str = "close",
    lengths: Sequence[int] = MOMENTUM_BARS,
    deviations: float = 2.0,
) -> Indicator:
    """Bollinger Bands at `deviations` standard deviations, and their width relative to the mean."""
    upper, lower, width, stats = {}, {}, {}, []
    for n in lengths:
        mean, sum_squares = _moments(price, n)
        std = sample_stddev(sum_squares)
        upper[f"{price}_bb_upper_{n}h"] = f"{mean} + {deviations}d * {std}"
        lower[f"{price}_bb_lower_{n}h"] = f"{mean} - {deviations}d * {std}"
        width[f"{price}_bb_width_{n}h"] = (
            f"try_divide({2 * deviations}d * {std}, {mean})"
        )
        stats += [mean, sum_squares]
    return Indicator(upper | lower | width, frames=stats)


def volatility(
    price: str = "close", lengths: Sequence[int] = VOLATILITY_BARS
) -> Indicator:
    """Rolling standard deviation of price levels (not returns) as a percentage of their mean."""
    outputs, stats = {}, []
    for n in lengths:
        mean, sum_squares = _moments(price, n)
        std = sample_stddev(sum_squares)
        outputs[f"{price}_volatility_{n}h"] = f"try_divide(100 * {std}, {mean})"
        stats += [mean, sum_squares]
    return Indicator(outputs, frames=stats)


def true_range(bars: int = 24) -> Indicator:
    """True range, which includes any gap from the previous close, and its average (ATR)."""
    prev_close = Lag("close")
    atr = RollingStat("mean", "_tr", bars)
    true_range_sql = (
        f"greatest(high - low, abs(high - {prev_close}), abs(low - {prev_close}))"
    )
    return Indicator(
        {"tr": "_tr", f"atr_{bars}h": f"{atr}"},
        lags=[prev_close],
        terms={
            "_tr": f"if(high is null or low is null or close is null, null, {true_range_sql})"
        },
        frames=[atr],
    )


def close_to_extremes(bars: int = 48) -> Indicator:
    """Ratios of the close to the highest high and the lowest low of the last `bars` bars."""
    highest = RollingStat("max", "high", bars)
    lowest = RollingStat("min", "low", bars)
    return Indicator(
        {
            "close_to_high_ratio": f"try_divide(close, {highest})",
            "close_to_low_ratio": f"try_divide(close, {lowest})",
        },
        frames=[highest, lowest],
    )


def volume_momentum(
    volume: str = "volume", lengths: Sequence[int] = VOLATILITY_BARS
) -> Indicator:
    """Ratio of volume to its rolling mean."""
    means = [RollingStat("mean", volume, n) for n in lengths]
    outputs = {
        f"{volume}_momentum_{mean.length}h": f"try_divide({quoted(volume)}, {mean})"
        for mean in means
    }
    return Indicator(outputs, frames=means)


def volume_zscore(
    volume: str = "volume", lengths: Sequence[int] = VOLATILITY_BARS
) -> Indicator:
    """Rolling z-score of volume."""
    return Indicator(
        {f"{volume}_zscore_{n}h": _zscore(volume, n) for n in lengths},
        frames=[stat for n in lengths for stat in _moments(volume, n)],
    )


def synthetic_funding(change_bars: int = 8, mean_bars: int = 24) -> Indicator:
    """Funding rate proxy: price change times volume change, with the latter clipped to [-1, 1].

    An increase from zero volume is an infinite relative change, so it is set to the upper bound.
    """
    close_lag = Lag("close", change_bars)
    volume_lag = Lag("volume", change_bars)
    clipped_change = (
        f"if({volume_lag} = 0, nullif(sign(volume), 0), {_clip(volume_lag.change, 1)})"
    )
    mean = RollingStat("mean", "_funding", mean_bars)
    return Indicator(
        {"synthetic_funding": "_funding", "synthetic_funding_ma": f"{mean}"},
        lags=[close_lag, volume_lag],
        terms={"_funding": f"{close_lag.change} * {clipped_change}"},
        frames=[mean],
    )


def illiquidity(bars: int = WEEK_BARS) -> Indicator:
    """Price range per unit of volume, and its z-score."""
    return Indicator(
        {
            "illiquidity": "_illiquidity",
            "illiquidity_zscore": _zscore("_illiquidity", bars),
        },
        terms={"_illiquidity": "try_divide(high - low, volume)"},
        frames=_moments("_illiquidity", bars),
    )


def futures_basis(futures: str, spot: str, bars: int = WEEK_BARS) -> Indicator:
    """The premium of a futures price over the spot price, in percent, and its z-score."""
    return Indicator(
        {"futures_basis": "_basis", "basis_zscore": _zscore("_basis", bars)},
        terms={"_basis": f"100 * (try_divide({quoted(futures)}, {quoted(spot)}) - 1)"},
        frames=_moments("_basis", bars),
    )


def exchange_flow_proxy(
    volume: str = "volume", bars: int = WEEK_BARS, limit: float = 3.0
) -> Indicator:
    """Clipped volume z-score as a proxy for exchange inflows and outflows."""
    zscore = _zscore(volume, bars)
    return Indicator(
        {"volume_zscore": zscore, "synthetic_exchange_flow": _clip(zscore, limit)},
        frames=_moments(volume, bars),
    )


def whale_activity_proxy(
    volume: str = "volume", change_bars: int = 24, mean_bars: int = 48
) -> Indicator:
    """Price-volume divergence as a proxy for the activity of large holders (whales)."""
    lags = [Lag("close", change_bars), Lag(volume, change_bars)]
    ratios = [f"try_divide({quoted(lag.column)}, {lag})" for lag in lags]
    mean = RollingStat("mean", "_divergence", mean_bars)
    return Indicator(
        {"pv_divergence": "_divergence", "synthetic_whale_activity": f"{mean}"},
        lags=lags,
        terms={"_divergence": " - ".join(ratios)},
        frames=[mean],
    )


def _moments(column: str, bars: int) -> tuple[RollingStat, RollingStat]:
    return RollingStat("mean", column, bars), RollingStat("squares", column, bars)


def _zscore(column: str, bars: int) -> str:
    mean, sum_squares = _moments(column, bars)
    return f"try_divide({quoted(column)} - {mean}, {sample_stddev(sum_squares)})"


def _clip(expr: str, limit: float) -> str:
    """Clip `expr` to [-limit, limit]. Unlike `greatest` and `least`, this preserves nulls."""
    return f"if(abs({expr}) > {limit}d, sign({expr}) * {limit}d, {expr})"


def _alias_formulas(formulas: Mapping[str, str]) -> list[str]:
    return [f"{sql} as {quoted(name)}" for name, sql in formulas.items()]
