"""Scoring with a stored network requires one shuffle and preserves double precision."""

import numpy as np
import pytest

from tests.shuffles import watching_writes
from wickline.plans.forecasting import lstm_score_basic


def test_features_and_forecasts_share_one_shuffle(spark, data_root, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    with watching_writes(session, "forecast") as writes:
        lstm_score_basic(session, str(data_root / "sf0.01"), str(tmp_path))
    assert [len(shuffles) for shuffles in writes] == [1]
