"""Test the largest differencing method on known examples, and the shard manifest invariants."""

import random
from itertools import product

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import documents, max_group_size
from wickline.llm import sharding
from wickline.llm.sharding import assign_shards, largest_differencing, write_shards
from wickline.session import create_small_df


def partition_sums(sizes, n_parts):
    return [
        sum(sizes[i] for i in part) for part in largest_differencing(sizes, n_parts)
    ]


def assert_contiguous_slots(pdf):
    assert all(
        sorted(shard_pdf.slot) == list(range(len(shard_pdf)))
        for _, shard_pdf in pdf.groupby("shard")
    )


def test_differencing_outperforms_greedy_partitioning():
    assert partition_sums([8, 7, 6, 5, 4], 2) == [16, 14]
    assert partition_sums([8, 7, 6, 5, 4], 3) == [11, 11, 8]
    assert partition_sums([5, 5, 5, 4, 4, 3, 3, 1], 3) == [11, 10, 9]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=60), st.integers(1, 7))
def test_items_are_assigned_once_and_imbalance_is_at_most_largest_item(sizes, n_parts):
    parts = largest_differencing(sizes, n_parts)
    assert sorted(i for part in parts for i in part) == list(range(len(sizes)))
    assert len(parts) == min(n_parts, len(sizes))
    assert max(partition_sums(sizes, n_parts)) - min(
        partition_sums(sizes, n_parts)
    ) <= max(sizes)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=7), st.integers(2, 3))
def test_small_inputs_match_reference_and_are_near_optimal(sizes, n_parts):
    partial_sums = [[size] + [0] * (n_parts - 1) for size in sizes]
    while len(partial_sums) > 1:
        spreads = [totals[0] - totals[-1] for totals in partial_sums]
        first, second = sorted(range(len(partial_sums)), key=lambda i: -spreads[i])[:2]
        partial_sums[first] = sorted(
            map(sum, zip(partial_sums[first], partial_sums[second][::-1])), reverse=True
        )
        del partial_sums[second]
    assert partition_sums(sizes, n_parts) == [
        total for total in partial_sums[0] if total
    ]

    optimum = min(
        max(
            sum(
                size
                for size, assigned_part in zip(sizes, assignment)
                if assigned_part == part
            )
            for part in range(n_parts)
        )
        for assignment in product(range(n_parts), repeat=len(sizes))
    )
    max_ratio = 1 if len(sizes) <= n_parts + 2 else 4 / 3 - 1 / (3 * n_parts)
    assert optimum <= partial_sums[0][0] <= max_ratio * optimum + 1e-9


def test_multilevel_partitioning_balances_shards_despite_skewed_group(session):
    rng = random.Random(0)
    texts = [f"{n} {'é' * rng.randint(0, 300)}" for n in range(2000)] + [
        "copy" * 20
    ] * 1000
    pdf = assign_shards(documents(session, texts), 5, chunk_items=50).toPandas()
    assert sorted(pdf.doc_id) == list(range(3000))
    assert (pdf["size"] == pdf.text.str.encode("utf-8").str.len() + 16).all()
    assert (pdf.groupby("text").shard.nunique() == 1).all()
    assert_contiguous_slots(pdf)
    totals = pdf.groupby("shard")["size"].sum()
    assert list(totals.index) == list(range(5)) and totals.max() < 1.001 * totals.min()


def test_identical_rows_are_numbered_in_small_salted_groups(cramped, monkeypatch):
    def spy_pieces(df):
        max_group_sizes.append(max_group_size(df, ["item", "salt"]))
        return original_pieces(df)

    max_group_sizes = []
    original_pieces = sharding._pieces
    monkeypatch.setattr(sharding, "_pieces", spy_pieces)
    texts = [None] * 200 + ["copy"] * 200 + ["a", "b"]
    ids = [None] * 200 + [7] * 200 + [7, 8]
    pdf = assign_shards(documents(cramped, texts, ids), 3).toPandas()
    assert sorted(pdf.groupby("shard").size()) == [2, 200, 200]
    assert_contiguous_slots(pdf)
    assert max_group_sizes[-1] <= 20


def test_edge_case_rows_get_unique_slots_and_are_written_in_order(session, tmp_path):
    docs = documents(
        session, [None, "", "a", "a", "b", "long " * 50_000], [None, 1, 2, 2, 2, 3]
    )
    assigned_df = assign_shards(docs, 6)
    assert assigned_df.columns == docs.columns
    pdf = assigned_df.toPandas()
    assert_contiguous_slots(pdf)
    assert sorted(pdf.groupby("shard")["size"].sum()) == [17, 32, 34, 250_016]
    write_shards(
        assigned_df.select("text", "shard", "slot"),
        f"{tmp_path}/shards",
        rows_per_file=1,
    )
    written_pdf = pq.read_table(tmp_path / "shards").to_pandas()
    assert (
        len(written_pdf) == 6
        and (written_pdf.part.astype(int) == written_pdf.slot).all()
    )


def test_custom_group_key_and_empty_input(session):
    docs = documents(session, list("abcd"), source=["s", "s", None, None])
    rows = assign_shards(docs, 4, group=col("source")).orderBy("doc_id").collect()
    assert rows[0].shard == rows[1].shard != rows[2].shard == rows[3].shard
    assert assign_shards(documents(session, []), 3).isEmpty()


def test_existing_part_column_is_written_unchanged(session, tmp_path):
    rows = [
        {"shard": 0, "slot": n, "part": name}
        for n, name in enumerate(["preface", "index"])
    ]
    assigned_df = create_small_df(session, rows, "shard int, slot long, part string")
    write_shards(assigned_df, f"{tmp_path}/shards", rows_per_file=1)
    written_df = session.read.parquet(f"{tmp_path}/shards")
    assert dict(written_df.select("part_", "part").collect()) == {
        0: "preface",
        1: "index",
    }
