"""Packed rows are processed in small Arrow batches to bound Python worker memory."""

import numpy as np
import pytest

from wickline.models.shards import assign_shards, sum_over_partitions


@pytest.mark.parametrize("dealt", [False, True])
def test_large_shard_is_processed_in_small_arrow_batches(spark, dealt):
    def count_rows(shard, rows):
        return {0: np.array([sum(1 for _ in rows)])}

    def measure_batches(batches):
        for batch in batches:
            yield type(batch).from_pydict({"size": [batch.nbytes]})

    df = spark.newSession().range(0, 200, 1, 1)
    df = df.selectExpr("id", "binary(rpad(string(id), 100000, 'x')) as packed")
    if dealt:
        total = assign_shards(df, ["id"], 1).total(count_rows)[0]
    else:
        total = np.frombuffer(sum_over_partitions(df, count_rows).first().vector)
    assert total.tolist() == [200]
    assert (
        max(size for (size,) in df.mapInArrow(measure_batches, "size long").collect())
        < 3 << 20
    )
