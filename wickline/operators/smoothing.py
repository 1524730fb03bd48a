"""Exponential moving averages (EMAs) and moving average convergence divergence (MACD)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wickline.operators.blockwise import (
    Block,
    carry_across_blocks,
    extend_blocks,
    prune_columns,
)
from wickline.operators.timeline import Timeline


class MacdSpans(NamedTuple):
    """EMA spans for MACD. A span of n gives a smoothing factor of 2/(n + 1)."""

    fast: int = 12
    slow: int = 26
    signal: int = 9


def add_macd(
    df: DataFrame,
    timeline: Timeline,
    price_column: str = "close",
    spans: MacdSpans = MacdSpans(),
) -> DataFrame:
    """Add the fast and slow EMAs, `macd`, `macd_signal` and `macd_histogram`.

    The three EMAs are linear in their initial state. Each block of a split series is therefore first
    smoothed from a zero state, and a short prefix scan over the blocks yields their true initial
    states. The result equals a single pass over the whole series. The price must not be missing.
    """
    fast_column = f"ema_{spans.fast}"
    slow_column = f"ema_{spans.slow}"

    def summarize_block(block: Block) -> np.ndarray:
        prices = block[price_column]
        return np.array(
            [len(prices), prices[0], *_compute_emas(prices, np.zeros(3), spans)[:, -1]]
        )

    def scan_summaries(blocks: Block) -> np.ndarray:
        summaries = blocks.matrix("averages")
        states = [_initial_state(summaries[0, 1])]
        for n_rows, _, *zero_state_emas in summaries[:-1]:
            decay = np.linalg.matrix_power(_decay_matrix(spans), int(n_rows))
            states.append(decay @ states[-1] + zero_state_emas)
        return np.array(states)

    def compute_macd(block: Block) -> dict[str, np.ndarray]:
        prices = block[price_column]
        state = block.context.get("averages", _initial_state(prices[0]))
        fast_ema, slow_ema, signal = _compute_emas(prices, state, spans)
        return {
            fast_column: fast_ema,
            slow_column: slow_ema,
            "macd": fast_ema - slow_ema,
            "macd_signal": signal,
        }

    prices = prune_columns(df, timeline, price_column)
    initial_states = carry_across_blocks(
        prices, timeline, "averages", summarize_block, scan_summaries
    )
    schema = (
        f"{fast_column} double, {slow_column} double, macd double, macd_signal double"
    )
    with_macd = extend_blocks(df, timeline, compute_macd, schema, initial_states)
    return with_macd.withColumn("macd_histogram", expr("macd - macd_signal"))


def _initial_state(first_price: float) -> np.ndarray:
    return np.array([first_price, first_price, 0.0])


def _compute_emas(
    prices: np.ndarray, state: np.ndarray, spans: MacdSpans
) -> np.ndarray:
    """Return the fast, slow and signal EMAs after each price, starting from `state`."""

    def ema(values: np.ndarray, initial_value: float, span: int) -> np.ndarray:
        seeded = pd.Series(np.append(initial_value, values))
        return seeded.ewm(span=span, adjust=False).mean().to_numpy()[1:]

    fast = ema(prices, state[0], spans.fast)
    slow = ema(prices, state[1], spans.slow)
    return np.array([fast, slow, ema(fast - slow, state[2], spans.signal)])


def _decay_matrix(spans: MacdSpans) -> np.ndarray:
    """Return the state transition matrix for one bar with a price of zero."""
    fast, slow, signal = (1 - 2 / (span + 1) for span in spans)
    signal_row = [(1 - signal) * fast, -(1 - signal) * slow, signal]
    return np.array([[fast, 0, 0], [0, slow, 0], signal_row])
