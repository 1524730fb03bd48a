"""Check physical plans for scalability: shuffles, sorts, partitioning and pushdown."""

import re

import pytest

from wickline.catalog import jobs


def get_job_plan(spark, data_dir, name, capsys):
    result_df = jobs()[name](spark, str(data_dir))
    capsys.readouterr()
    result_df.explain("formatted")
    return capsys.readouterr().out


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["bollinger_bands", "proxy_features", "signal_threshold_sweep"]
)
def test_plan_has_one_shuffle_one_sort_and_no_python_udfs(spark, odd_dir, name, capsys):
    plan = get_job_plan(spark, odd_dir, name, capsys)
    assert (count("Exchange", plan), count("Sort", plan)) == (1, 1)
    assert not re.search("Python|InArrow|InPandas", plan)


@pytest.mark.parametrize("name", ["illiquidity", "forward_fill", "regime_duration"])
def test_windows_over_split_series_are_partitioned_by_block(
    cutting_spark, odd_dir, name, capsys
):
    plan = get_job_plan(cutting_spark, odd_dir, name, capsys)
    window_specs = re.findall(r"windowspecdefinition\((.*?)ASC", plan)
    assert window_specs and all("_block" in spec for spec in window_specs)
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)


def test_range_scans_push_down_predicates(spark, odd_dir, capsys):
    plan = get_job_plan(spark, odd_dir, "scan_candles", capsys)
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert (
        "EqualTo(symbol," in pushed_filters and "LessThan(start_time," in pushed_filters
    )
    assert "fetched_at" not in plan


def test_signals_avoid_shuffle_and_prune_columns(spark, odd_dir, capsys):
    plan = get_job_plan(spark, odd_dir, "fixed_signals", capsys)
    assert count("Exchange", plan) == 0
    assert "regime" not in plan


def test_feature_selection_uses_no_python_udfs(spark, odd_dir, capsys):
    plan = get_job_plan(spark, odd_dir, "select_k_best", capsys)
    assert count("Exchange", plan) == 1 and not re.search(
        "Python|InArrow|InPandas", plan
    )


def test_weekly_models_are_fitted_on_executors(spark, odd_dir, capsys):
    plan = get_job_plan(spark, odd_dir, "walk_forward_forecast", capsys)
    assert count("Scan parquet", plan) == 1 and "hashpartitioning(fold" in plan
    assert not re.search("LocalTableScan|SinglePartition", plan)
