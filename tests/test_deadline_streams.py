"""Tests for watermarked streams: finalized output, bounded state and input reconciliation."""

from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from operator import itemgetter
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows, query
from tests.live_feed import N_FILES, land_files
from tests.stops import stopping_before
from wickline.catalog import jobs
from wickline.functions.times import HOUR
from wickline.sources.store import StoredTable
from wickline.sources.tables import OHLCV, SERIES_KEYS
from wickline.statements import render_statement
from wickline.streaming.deliveries import settle
from wickline.streaming.runner import Pace

LEDGER = "stream_delivery_ledger"
TIMELY = "stream_timely_bars"
HOURS = "stream_closed_hours"
TABLES = {LEDGER: "published_bars", TIMELY: "timely_bars", HOURS: "closed_hours"}
DELIVERY_KEYS = ["message_id", "point_no"]


class StreamDirs:
    """Test harness holding the input and output directories of the three streaming jobs."""

    def __init__(self, spark, root):
        self.spark = spark.newSession()
        self.inbox = root / "inbox"
        self.outputs = root / "outputs"
        self.spark.conf.set("spark.sql.shuffle.partitions", "2")
        self.spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")

    def run(self, name, **options):
        return jobs()[name](
            self.spark, str(self.inbox), str(self.outputs), **options
        ).toArrow()

    def run_all(self, **options):
        with ThreadPoolExecutor() as pool:
            return {name: pool.submit(self.run, name, **options) for name in TABLES}

    def expected(self, name):
        return query(self.inbox, render_statement(name))

    def table(self, name):
        return StoredTable(self.spark, self.outputs / name)

    def frame(self, name):
        return self.table(name).read().toPandas()

    def state(self, name):
        return self.spark.read.format("statestore").load(
            f"{self.outputs / TABLES[name]}/_progress"
        )


@pytest.fixture(scope="module")
def live(spark, tmp_path_factory):
    """Run the streams on empty input, then half of the files at once, then one file per batch.

    Two failures are injected: one in a batch that only advances the watermark, and one in a
    batch with data.
    """

    def fail_in_second_batch(**options):
        tables = map(streams.table, TABLES.values())
        with stopping_before(*((table.path, table.version + 2) for table in tables)):
            runs = streams.run_all(**options)
        for run in runs.values():
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run.result()

    streams = StreamDirs(spark, tmp_path_factory.mktemp("live"))
    land_files(streams.inbox, [])
    assert not any(run.result().num_rows for run in streams.run_all().values())
    land_files(streams.inbox, range(3))
    fail_in_second_batch()
    streams.halfway = {
        name: (run, streams.expected(name)) for name, run in streams.run_all().items()
    }
    streams.published = {
        name: streams.table(table).read().toArrow() for name, table in TABLES.items()
    }
    land_files(streams.inbox, range(3, N_FILES))
    fail_in_second_batch(pace=Pace(1))
    streams.results = streams.run_all(pace=Pace(1))
    return streams


def test_idle_source_keeps_hourly_windows_open_only_until_idle_timeout(spark, tmp_path):
    streams = StreamDirs(spark, tmp_path)
    land_files(streams.inbox, [0])
    land_files(streams.inbox, range(1, 4), "feed_messages")
    streams.run(HOURS)
    assert streams.state(HOURS).select("key.hour_start").distinct().count() > 6

    land_files(streams.inbox, [4], "feed_messages")
    assert_same_rows(streams.run(HOURS, idle_minutes=60), streams.expected(HOURS))
    open_hours = streams.state(HOURS).select("key.hour_start").toPandas().hour_start
    published = streams.table("closed_hours").read().toArrow()
    assert (
        open_hours.nunique() == 3
    ), "two hours until the deadline, and one of idle time"
    assert max(published["hour_start"].to_pylist()) == open_hours.min() - HOUR

    land_files(streams.inbox, [1], "sentiment_posts")
    streams.run(HOURS, idle_minutes=60)
    assert_same_rows(streams.table("closed_hours").read().toArrow(), published)
    late_pdf = streams.frame("untimely_inputs").query("kind == 'post'")
    landed_pdf = pd.read_parquet(
        streams.inbox / "sentiment_posts.parquet" / "1.parquet"
    )[1:]
    counted_pdf = pd.read_parquet(
        streams.inbox / "sentiment_posts.parquet" / "0.parquet"
    )
    late_keys, landed_keys, counted_keys = (
        set(zip(pdf.post_id, pdf.collected_at))
        for pdf in (late_pdf, landed_pdf, counted_pdf)
    )
    assert (
        "after_close" in set(late_pdf.reason)
        and landed_keys - counted_keys <= late_keys
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 12), st.integers(0, 3), st.booleans()), max_size=25
    )
)
@example([(2, 2, True), (1, 3, False)])
def test_accepts_first_deliveries_in_event_time_order_for_any_batching(deliveries):
    """Bar n closes at time n and arrives up to 3 time units late. Any delivery may end a batch."""
    state = SimpleNamespace(exists=False, setTimeoutTimestamp=lambda timestamp: None)
    state.update = lambda value: vars(state).update(exists=True, get=value)
    arrivals = sorted(
        ((bar + delay, bar, ends_batch) for bar, delay, ends_batch in deliveries),
        key=itemgetter(0),
    )
    rows = [
        dict.fromkeys(OHLCV, 1.0)
        | {
            "start_time": bar,
            "finish": bar,
            "arrived": arrived,
            "message_id": n,
            "point_no": 0,
        }
        for n, (arrived, bar, _) in enumerate(arrivals)
    ]
    bounds = [
        0,
        *(n + 1 for n, (*_, ends_batch) in enumerate(arrivals) if ends_batch),
        len(rows),
    ]
    batches = [
        (rows[a:b], rows[a - 1]["arrived"] - 4 if a else 0) for a, b in pairwise(bounds)
    ]
    emitted = []
    for batch, watermark in [*batches, ([], 99)]:
        state.getCurrentWatermarkMs = watermark.__int__
        for chunk in settle(
            4, SERIES_KEYS, [pd.DataFrame([row]) for row in reversed(batch)], state
        ):
            emitted += chunk.query("outcome != 'warm_up'").to_dict("records")
    first_id_by_bar = {row["start_time"]: row["message_id"] for row in reversed(rows)}
    accepted_ids = [
        row["message_id"] for row in emitted if row["outcome"] == "accepted"
    ]
    assert accepted_ids == [first_id_by_bar[bar] for bar in sorted(first_id_by_bar)]
    replay_ids = [row["message_id"] for row in emitted if row["outcome"] == "replay"]
    assert sorted(accepted_ids + replay_ids) == list(range(len(rows)))
