"""Overlapping windows are packed into shared arrays that rarely duplicate a row's features."""

from wickline.operators.sequences import pack_windows, unpack_windows
from wickline.operators.timeline import Timeline

SAMPLE_IDS = [n for n in range(48, 2_000) if n % 7]


def build_packed_windows(spark):
    df = spark.range(2_000).selectExpr(
        "id % 2 as series",
        "id as row_id",
        "id div 6 as start_time",
        "double(id) as label",
    )
    df = df.selectExpr("*", "label as up", "-label as down", "'train' as split")
    timeline = Timeline.of(df, ["series"])
    is_sample = "row_id >= 48 and row_id % 7 != 0"
    return pack_windows(df, timeline, ["up", "down"], ["label", "split"], is_sample)


def test_packing_preserves_all_windows_with_minimal_duplication(cutting_spark):
    packed_df = build_packed_windows(cutting_spark)
    actual = sorted(
        (row.label, row.inputs) for row in unpack_windows(packed_df).collect()
    )
    assert actual == [
        (n, [v for m in range(n - 48, n, 2) for v in (m, -m)]) for n in SAMPLE_IDS
    ]
    assert packed_df.selectExpr("sum(size(_values))").first()[0] <= 1.25 * 2 * 2_000
