"""Small raw tables that cover edge cases. All symbols, prices, bodies and topics are synthetic.

Besides nulls and NaN they contain trading halts, zero prices, spikes, long outages, a timestamp
with more duplicates than fit in one block, non-overlapping sources, and out-of-order rows.
"""

from __future__ import annotations

import json
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wickline.functions.times import HOUR, INTERVAL_MS, MINUTE, epoch_ms

END = epoch_ms("2025-01-01")
OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")

_POINT_TYPE = pa.struct(
    {
        "start_time": pa.int64(),
        **dict.fromkeys((*OHLCV_COLUMNS, "reading"), pa.float64()),
    }
)
_COLUMN_TYPES = {
    "http_status": pa.int32(),
    "regime": pa.int32(),
    "regime_pred": pa.int32(),
    "points": pa.list_(_POINT_TYPE),
}


def write_edge_case_tables(output_dir: Path, models_from: Path) -> Path:
    """Write all raw tables to `output_dir`, copying the model tables from `models_from`."""
    rng = np.random.default_rng(7)
    candles = _generate_candles(rng)
    tables = {
        "candles": candles,
        "exchange_flows": _generate_flows(rng),
        "utxo_values": _chain(rng),
        "open_interest": _generate_open_interest(rng),
        "api_responses": _generate_responses(candles),
        "feed_messages": _generate_messages(rng, candles),
        "sentiment_posts": _generate_posts(rng),
        "forecast_runs": _forecasts(rng),
    }
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", rows)
    for name in ("regime_models.parquet", "network_weights.parquet"):
        shutil.copyfile(models_from / name, output_dir / name)
    return output_dir


def write_rows(path: Path, rows: list[dict]) -> None:
    """Write rows of a raw table as one Parquet file."""
    columns = {
        name: pa.array([row[name] for row in rows], _COLUMN_TYPES.get(name))
        for name in rows[0]
    }
    pq.write_table(pa.table(columns), path)


def random_walk(rng: np.random.Generator, n: int, start: float = 100.0) -> np.ndarray:
    """Generate `n` prices with positively autocorrelated log returns."""
    log_returns = np.convolve(rng.normal(0, 0.008, n + 2), [1, 0.5, 0.25], "valid")
    return start * np.exp(log_returns.cumsum())


def _generate_timestamps(n: int, step: int = HOUR, end: int = END) -> list[int]:
    return [end - step * offset for offset in range(n, 0, -1)]


def _add_ingestion_metadata(
    rng: np.random.Generator, rows: list[dict], fetched: bool = True
) -> list[dict]:
    """Shuffle rows and add row ids and, optionally, fetch times that don't follow id order."""
    ingested_rows = []
    for position, index in enumerate(rng.permutation(len(rows))):
        row = {"row_id": 2**40 + position, **rows[index]}
        if fetched:
            delay = timedelta(hours=int(rng.choice([1, 2, 400], p=[0.5, 0.49, 0.01])))
            row["fetched_at"] = datetime(1970, 1, 1) + timedelta(
                milliseconds=row["start_time"]
            )
            row["fetched_at"] += delay
        ingested_rows.append(row)
    return ingested_rows


def _inject_bad_values(
    rng: np.random.Generator, rows: list[dict], rate: float, **bad_values: list
) -> list[dict]:
    for row in rows:
        for column, values in bad_values.items():
            if rng.random() < rate:
                row[column] = values[rng.integers(len(values))]
    return rows


def _generate_series(
    rng, provider: str, symbol: str, interval: str, n: int, price=100.0
) -> list[dict]:
    times = _generate_timestamps(n, INTERVAL_MS.get(interval, HOUR))
    closes = random_walk(rng, n, price).tolist()
    return [
        {
            **{"provider": provider, "symbol": symbol, "bar_interval": interval},
            "start_time": time,
            "open": close * rng.uniform(0.995, 1.005),
            "high": close * rng.uniform(1.0, 1.01),
            "low": close * rng.uniform(0.99, 1.001),
            "close": close,
            "volume": round(rng.lognormal(3, 0.6), 1),
        }
        for time, close in zip(times, closes)
    ]


def _generate_candles(rng: np.random.Generator) -> list[dict]:
    halted_bars = _generate_series(
        rng, "arvo-linear", "HALTUSD", "1h", 520, price=0.0007
    )
    for row in halted_bars[100:300]:
        row.update(dict.fromkeys(OHLCV_COLUMNS, 0.0007), volume=0.0)
    halted_bars[350]["close"], halted_bars[420]["close"] = 0.0, 0.07
    minute_bars = _generate_series(rng, "arvo-linear", "ZORVUSD", "1m", 400)
    for row in minute_bars[150:330]:
        row["start_time"] = minute_bars[150]["start_time"]
    outage_bars = _generate_series(
        rng, "belun-spot", "HALTUSD", "1h", 600, price=0.0007
    )
    dirty_bars = halted_bars + minute_bars + outage_bars[:150] + outage_bars[480:]
    dirty_bars += _generate_series(rng, "arvo-inverse", "ZORVUSD", "1h", 260)
    dirty_bars += _generate_series(rng, "arvo-linear", "LONEUSD", "15m", 130)
    dirty_bars += _generate_series(rng, "arvo-linear", "APARTUSD", "1h", 30)
    dirty_bars += _generate_series(rng, "belun-spot", "APARTUSD", "1h", 300)[:40]
    dirty_bars += [dict(row, volume=1.5) for row in dirty_bars[::70]]
    _inject_bad_values(
        rng, dirty_bars, 0.004, **dict.fromkeys(OHLCV_COLUMNS, [None, float("nan")])
    )
    clean_bars = _generate_series(
        rng, "arvo-linear", "ZORVUSD", "1h", 560, price=40_000.0
    )
    clean_bars += _generate_series(
        rng, "belun-spot", "ZORVUSD", "1h", 600, price=40_000.0
    )
    clean_bars += _generate_series(rng, "arvo-linear", "ZORVUSD", "1M", 1)
    clean_bars += _generate_series(rng, "dovik-linear", "ZORVUSD", "7x", 9)[::3]
    clean_bars += _generate_series(rng, "arvo-linear", " ", "1h", 3)
    clean_bars += [dict(clean_bars[0], start_time=epoch_ms("2020-06-01"))]
    return _add_ingestion_metadata(rng, dirty_bars + clean_bars)


def _generate_flows(rng: np.random.Generator) -> list[dict]:
    hours_by_symbol = {"ZORVUSD": 580, "HALTUSD": 450, "APARTUSD": 20, "loneusd": 20}
    rows = [
        {
            **{"symbol": symbol, "start_time": time, "end_time": time + HOUR - 1000},
            "inflow_volume": round(rng.lognormal(3, 1), 1) + 0.1,
            "inflow_mean": rng.uniform(1, 2),
            "confirmed": True,
        }
        for symbol, n in hours_by_symbol.items()
        for time in _generate_timestamps(n)
        if not 200 * HOUR < END - time < 215 * HOUR
    ]
    bad_values = {
        "inflow_volume": [None, float("nan"), 0.0],
        "confirmed": [None],
        "end_time": [None],
    }
    _inject_bad_values(
        rng, [row for row in rows if row["symbol"] != "ZORVUSD"], 0.02, **bad_values
    )
    return _add_ingestion_metadata(
        rng, rows + [dict(row, inflow_mean=3.0) for row in rows[::40]]
    )


def _chain(rng: np.random.Generator) -> list[dict]:
    times_by_symbol = {
        "ZORVUSD": _generate_timestamps(590, end=END + 30 * MINUTE),
        "HALTUSD": _generate_timestamps(19, 24 * HOUR) + [END - 100 * HOUR] * 300,
        "APARTUSD": _generate_timestamps(5),
    }
    rows = [
        {"symbol": symbol, "start_time": time, "t": time // 1000}
        | {"median_usd": rng.uniform(9, 99)}
        for symbol, times in times_by_symbol.items()
        for time in times
    ]
    return _add_ingestion_metadata(
        rng,
        _inject_bad_values(rng, rows, 0.01, t=[None], median_usd=[None, float("nan")]),
    )


def _generate_open_interest(rng: np.random.Generator) -> list[dict]:
    number_formats = ["{:.1f}", " {:.2f} ", "+{:.0f}.", "{:.3E}"]
    hours_by_symbol = {
        "ZORVUSD": 540,
        "HALTUSD": 400,
        "APARTUSD": 8,
        " ": 2,
        "LONEUSD": 3,
    }
    rows = [
        {"symbol": symbol, "start_time": time, "t": time // 1000}
        | {
            name: rng.choice(number_formats).format(rng.uniform(500, 600))
            for name in OHLCV_COLUMNS[:4]
        }
        for symbol, n in hours_by_symbol.items()
        for time in _generate_timestamps(n)
        if not 60 * HOUR < END - time < 90 * HOUR
    ]
    halted_rows = [row for row in rows if row["symbol"] == "HALTUSD"]
    _inject_bad_values(
        rng,
        halted_rows,
        0.02,
        high=["n/a", "nan", "1d", "12f", "0x1A", "1,204.5", "5\n", "٣"],
    )
    rows[-1].update(open=None, close="Infinity")
    return _add_ingestion_metadata(
        rng, _inject_bad_values(rng, rows, 0.02, low=[None, "", "   "], t=[None])
    )


def _generate_responses(candles: list[dict]) -> list[dict]:
    high_price_bars = [row for row in candles if row["close"] and row["close"] > 1000]
    existing_bars = [
        row
        for row in high_price_bars
        if (row["provider"], row["bar_interval"]) == ("arvo-linear", "1h")
    ]
    records = [
        {name: row[name] for name in ("start_time", *OHLCV_COLUMNS)}
        for row in existing_bars[:6]
    ]
    revised = [dict(record, close="  1.5e2 ") for record in records[:3]]
    new_record = dict(records[0], start_time=END + HOUR, note={"a": [1]})
    malformed = [
        7,
        None,
        [new_record],
        dict(new_record, start_time="1"),
        dict(new_record, start_time=1.5),
        {"open": 1},
    ]
    partial = [
        dict(new_record, start_time=END, low=None, high="1d", open=True),
        {"start_time": -5},
    ]
    deep_fields = {
        "a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": {"i": 1}}}}}}}},
        "a_b": "x",
        "none": {},
    }
    nested = {
        "start_time": END,
        "start": {"time": 2},
        "ok": False,
        "tags": [1, {"x": 2}],
        **deep_fields,
    }
    quoted = {
        "start_time": END,
        "Text": ' "é"\t',
        "n": " -.5 ",
        "void": None,
        "blank": "",
    }
    valid_body = json.dumps({"page": {"data": 1}, "data": records})
    responses = [
        ("candle", 200, valid_body),
        (
            "candle",
            200,
            json.dumps(revised + [new_record, dict(new_record, volume=2)], indent=2),
        ),
        ("candle", 200, json.dumps({"data": malformed + partial})),
        ("inflow", 200, json.dumps([nested, quoted, quoted, *malformed])),
        ("utxo_median", 200, json.dumps({"data": [{"start_time": END}]})),
        *[("candle", status, valid_body) for status in (None, 429, 500)],
        *[
            (endpoint, 200, body)
            for endpoint in ("candle", "inflow")
            for body in (
                None,
                "",
                " ",
                valid_body[:-9],
                valid_body + "]",
                valid_body + valid_body,
                "[]",
                "null",
                '"[1]"',
            )
        ],
        ("candle", 200, '{"error": "not ready"}'),
        ("candle", 200, '{"data": {"start_time": 1}}'),
    ]
    return [
        {
            "response_id": 900 - n,
            "fetched_at": datetime(2024, 12, 22) + timedelta(days=n % 3),
            **{"http_status": status, "body": body},
            **{"provider": "arvo-linear" if n != 3 else "", "endpoint": endpoint},
            **{
                "symbol": "ZORVUSD",
                "bar_interval": "1h",
                "range_start": n // 4,
                "range_end": END,
            },
        }
        for n, (endpoint, status, body) in enumerate(responses)
    ]


def _generate_messages(rng: np.random.Generator, candles: list[dict]) -> list[dict]:
    def build_topic(prefix: str, symbol: str, period: str) -> str:
        return f"{prefix}?" + "&".join(rng.permutation([f"symbol={symbol}", period]))

    streamed_bars = [
        row
        for row in candles
        if row["provider"] == "arvo-linear" and rng.random() < 0.8
    ]
    streamed_bars += _generate_series(rng, "cesta-spot", "NEWUSD", "5m", 50)
    messages = []
    for row in streamed_bars:
        delay = int(rng.choice([0, 300 * HOUR], p=[0.98, 0.02]))
        point = {name: row[name] for name in ("start_time", *OHLCV_COLUMNS)}
        points = (
            [point] if rng.random() < 0.9 else [None, dict(point, close=7.0), point]
        )
        period = f"interval={row['bar_interval']}"
        topic = build_topic(f"{row['provider']}|candle", row["symbol"], period)
        messages.append((row["start_time"] + delay, topic, points))
    periods = ["window=hour"] * 6 + ["window=day", "i=1month", "i=1h", "i=1H"]
    for time in _generate_timestamps(300) + _generate_timestamps(20):
        reading = [None, float("nan"), *rng.uniform(1, 9, 18)][rng.integers(20)]
        topic = build_topic("flowfeed|inflow", "ZORVUSD", rng.choice(periods))
        point = {"start_time": time, "reading": reading}
        messages.append((time + int(rng.integers(200)) * HOUR, topic, [point]))
    valid_topic = "arvo-linear|candle?symbol=ZORVUSD&interval=1h"
    valid_points = messages[0][2]
    invalid_topics = [
        None,
        "",
        valid_topic + "\n",
        valid_topic + "&x=1",
        valid_topic[11:],
        valid_topic.replace("USD", "="),
    ]
    messages += [(END, topic, valid_points) for topic in invalid_topics]
    messages += [(END, valid_topic, points) for points in (None, [], [{"close": 1.0}])]
    rows = [
        {"message_id": 10 * n, "conn_id": "c1", "topic": topic, "points": points}
        | {
            "local_timestamp_ms": time + int(rng.integers(2 * HOUR)),
            "msg_type": "delta",
        }
        for n, (time, topic, points) in enumerate(
            sorted(messages, key=lambda message: message[0])
        )
    ]
    _inject_bad_values(
        rng, rows, 0.02, local_timestamp_ms=[None], msg_type=[None, "snapshot", "ack"]
    )
    rows.append(
        dict.fromkeys(rows[0]) | {"message_id": 5, "conn_id": "c1", "msg_type": "ack"}
    )
    return rows + rows[::30]


def _generate_posts(rng: np.random.Generator) -> list[dict]:
    classes = [
        "positive",
        "neutral",
        "negative",
        " Positive ",
        "NEGATIVE",
        "",
        "neutral\n",
        None,
    ]
    rows = []
    for n in range(500):
        hours = rng.integers(40) * 12 + rng.random()
        posted_at = datetime(2024, 12, 10) + timedelta(hours=hours)
        rows.append(
            {
                "post_id": n // 2,
                "symbol": ["ZORVUSD", "HALTUSD", "zorvusd"][n % 3],
                "channel": "a",
            }
            | {
                "posted_at": posted_at,
                "collected_at": posted_at + timedelta(days=n % 9),
            }
            | {"action_score": rng.uniform(-1, 1), "sentiment_class": classes[n % 8]}
        )
    null_values = dict.fromkeys(("symbol", "channel", "posted_at"), [None])
    _inject_bad_values(rng, rows, 0.1, action_score=[None, float("nan")], **null_values)
    return rows + rows[::3]


def _forecasts(rng: np.random.Generator) -> list[dict]:
    rows = []
    for run_id, n in enumerate([700, 300, 120, 60, 60, 40, 5, 2, 1]):
        closes = random_walk(rng, n)
        regimes = np.repeat(rng.integers(3, size=n), 17).tolist()
        forecasts = np.append(closes[1:], 100) * rng.normal(1, 0.006, n)
        for time, close, forecast, regime in zip(
            _generate_timestamps(n), closes, forecasts, regimes
        ):
            rows.append(
                {"run_id": run_id, "symbol": "ZORVUSD" if run_id != 2 else "HALTUSD"}
                | {"start_time": time, "close": close, "forecast": forecast}
                | {"regime": regime if run_id != 3 else None, "regime_pred": regime}
            )
    for row in rows[100:220]:
        row["start_time"] = rows[100]["start_time"]
    for row in rows[300:480]:
        row["regime"] = None
    missing_values = [None, float("nan")]
    _inject_bad_values(
        rng,
        rows[:-8],
        0.02,
        close=missing_values,
        forecast=missing_values,
        regime_pred=[None, 9],
    )
    # The price triples during a short position and drops to zero during a long position.
    rows[800].update(close=100.0, forecast=50.0, regime_pred=2)
    rows[801].update(close=300.0)
    rows[1000].update(close=100.0, forecast=150.0, regime_pred=1)
    rows[1001].update(close=0.0, symbol="ZORVUSD")
    return _add_ingestion_metadata(rng, rows, fetched=False)
