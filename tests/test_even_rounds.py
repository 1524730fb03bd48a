"""Each shard's training load is balanced across the rounds between weight-averaging steps."""

from dataclasses import replace

import pytest
from wickline.models.shards import Shards, assign_shards


@pytest.mark.parametrize("n_parts", [1, 3, 9])
def test_each_row_is_in_exactly_one_round_despite_ties_and_empty_shards(spark, n_parts):
    df = spark.range(14).selectExpr("id", "id div 2 as key", "1 + id * id as weight")
    shards = Shards(assign_shards(df, ["key"], 2).rows, 3)
    round_filters = shards.stretches(n_parts, "weight")
    matches = shards.rows.selectExpr(*round_filters).collect()
    assert len(round_filters) == n_parts and [sum(row) for row in matches] == [1] * 14
