"""Synthetic feed messages and posts near their lateness cutoffs, batched in arrival order."""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np

from tests.odd_tables import END, OHLCV_COLUMNS, random_walk, write_rows
from wickline.functions.times import HOUR, INTERVAL_MS, MINUTE

N_FILES, N_HOURS = 6, 12
START = END - N_HOURS * HOUR


def land_files(landing_dir: Path, batch_ids: Iterable[int], *table_names: str) -> None:
    """Write the given batches as files for `table_names`, or for both tables by default.

    Modification times are set so the files arrive in the given order, after any existing files.
    """
    for name in table_names or _build_file_batches():
        table_dir = landing_dir / f"{name}.parquet"
        batches = _build_file_batches()[name]
        table_dir.mkdir(parents=True, exist_ok=True)
        for batch_id in batch_ids:
            mtime = 1e9 + len(os.listdir(table_dir))
            write_rows(table_dir / f"{batch_id}.parquet", batches[batch_id])
            os.utime(table_dir / f"{batch_id}.parquet", (mtime, mtime))


@cache
def _build_file_batches() -> dict[str, list[list[dict]]]:
    """Split each table into batches that start with a duplicate of the prior batch's last row."""
    rng, batches = np.random.default_rng(3), {}
    tables = {
        "feed_messages": _generate_messages(rng),
        "sentiment_posts": _generate_posts(rng),
    }
    for name, rows in tables.items():
        bounds = np.linspace(0, len(rows), N_FILES + 1).astype(int)
        batches[name] = [
            rows[max(start - 1, 0) : end] for start, end in zip(bounds, bounds[1:])
        ]
    return batches


def _generate_messages(rng: np.random.Generator) -> list[dict]:
    delays = [
        0,
        0,
        5_000,
        5_000,
        5_000,
        20 * MINUTE,
        HOUR,
        HOUR,
        HOUR + 1,
        3 * HOUR,
        -1,
    ]
    messages = []
    for symbol, interval, n_hours in [
        ("AUSD", "1m", 12),
        ("AUSD", "1h", 12),
        ("IDLEUSD", "5m", 2),
    ]:
        step = INTERVAL_MS[interval]
        times = range(START, START + n_hours * HOUR, step)
        for time, close in zip(times, random_walk(rng, len(times))):
            values = [close * 1.001, close * rng.uniform(1, 1.01), close * 0.99, close]
            point = {
                "start_time": time,
                **dict(zip(OHLCV_COLUMNS, [*values, rng.uniform(1, 9)])),
            }
            bad_close = {"close": [7.0, None, float("nan")][rng.integers(3)]}
            for payload in [point, point, point | bad_close][: rng.integers(1, 4)]:
                topic = f"arvo-linear|candle?symbol={symbol}&interval={interval}"
                arrival = time + step + rng.choice(delays)
                messages.append((arrival, topic, [payload] * rng.integers(1, 3)))
    for time in [*range(START, END, HOUR), START + MINUTE, None] * 2:
        reading = [None, *rng.uniform(1, 9, 5)][rng.integers(6)]
        point = {"start_time": time, "reading": reading}
        arrival = (time or START) + HOUR + rng.choice(delays)
        messages.append((arrival, "flowfeed|inflow?symbol=AUSD&window=hour", [point]))
    return [
        {
            "message_id": n,
            "conn_id": "c",
            "topic": topic,
            "points": points,
            "msg_type": "delta",
        }
        | {"local_timestamp_ms": None if n % 97 == 96 else int(arrival)}
        for n, (arrival, topic, points) in enumerate(
            sorted(messages, key=lambda message: message[0])
        )
    ]


def _generate_posts(rng: np.random.Generator) -> list[dict]:
    start_time = datetime(1970, 1, 1) + timedelta(milliseconds=START)
    rows = []
    delays = [timedelta(minutes=n) for n in (0, 50, 70, 120, 300)]
    delays += [timedelta(microseconds=-1), timedelta(hours=2, microseconds=1)]
    for n in range(300):
        hour = start_time + timedelta(hours=int(rng.choice([0, 1, *range(3, N_HOURS)])))
        rows.append(
            {
                "post_id": n // 2,
                "symbol": ["AUSD", "AUSD", "ausd", None][n % 4],
                "channel": "a",
            }
            | {"posted_at": None if n % 50 == 49 else hour + timedelta(minutes=n % 60)}
            | {"collected_at": hour + delays[n % 7]}
            | {"action_score": float("nan") if n % 9 == 8 else rng.uniform(-1, 1)}
            | {
                "sentiment_class": ["positive", " Neutral", "negative", None, "odd"][
                    n % 5
                ]
            }
        )
    return sorted(rows + rows[::5], key=lambda row: row["collected_at"])
