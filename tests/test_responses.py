"""Tests for validating and parsing raw responses. All response bodies are synthetic."""

import pytest

from wickline.plans.ingestion import scan_candles, scan_metric_range

EXPECTED_OUTCOMES = {
    '[{"a": 1, "a": 2}]': "ok",
    ' \n{"page": {}, "data": [null]}\t': "ok",
    '{"data": []}': "empty",
    '{"Data": [1]}': "no_data",
    '{"data": "[1]"}': "no_data",
    "null": "no_data",
    "12": "no_data",
    **dict.fromkeys(
        [
            "[1],[2]",
            "[1]]",
            "[1] x",
            "[1,]",
            "[NaN]",
            "['a']",
            "[01]",
            '["a\tb"]',
            '"open',
            "1]",
        ],
        "malformed",
    ),
}


def test_adjacent_range_scans_do_not_overlap(spark, odd_dir):
    def scan_ids(start, end):
        return [
            row.row_id
            for row in scan_candles(spark, odd_dir, start=start, end=end).collect()
        ]

    earlier = scan_ids("2024-12-10", "2024-12-20")
    later = scan_ids("2024-12-20", "2024-12-22")
    assert (len(earlier), len(later)) == (240, 48)
    assert sorted(earlier + later) == sorted(scan_ids("2024-12-10", "2024-12-22"))


def test_unknown_markets_and_metrics_are_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match="Unknown market 'options'"):
        scan_candles(spark, odd_dir, market="options")
    with pytest.raises(ValueError, match="Choose metrics from"):
        scan_metric_range(spark, odd_dir, metrics=["outflow"])
