"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages pass through extra columns regardless of name and return empty output for empty input. To
resume an interrupted run, rerun it with the same directories.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wickline.llm.decontamination import drop_contaminated
from wickline.llm.jobs import N_SHARDS, corpus_lexicon, mix_documents
from wickline.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from wickline.llm.sharding import assign_shards, write_shards
from wickline.llm.toxicity import drop_toxic
from wickline.session import build_session, passing_checkpoints
from wickline.sources.files import HadoopDirectory
from wickline.sources.store import JobOutputs
from wickline.sources.tables import read_repartitioned, read_table, table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold, using a lexicon trained on `labels`.

    Null and empty texts are kept, and long texts are scored without truncation. Duplicate rows are
    kept or dropped together.
    """
    return drop_toxic(docs, corpus_lexicon(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, with one row per ID.

    Documents are linked if their five-word shingle similarity is at least 80%. Long texts are
    compared without truncation. Documents with no words or a null ID are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from `benchmark`.

    All other documents, including those with no words, pass through unchanged. Long texts are
    scanned without truncation. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens, raking to the target shares of source, language and topic.

    A null source or language is a separate category. Duplicate rows are kept or dropped together.
    Long texts contribute their full token count, and texts with no tokens are sampled with their
    stratum's probability.
    """
    return mix_documents(docs).where("selected").select("document.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size.

    Adds or overwrites the `size`, `shard` and `slot` columns. Null text is treated as empty, and
    every row gets its own slot. A text larger than the average shard size gets a dedicated shard.
    Ties in size are broken by hash.
    """
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each stage's output is materialized as a Parquet table named after the stage, then read back.
    Tables are written to `output_dir`, or by default to a new directory under
    `spark.checkpoint.dir`. Stages whose table is already complete are skipped. Raises ValueError
    if an existing table was built from a different input directory.
    """
    docs = read_repartitioned(spark, sf_dir, "documents")
    outputs = JobOutputs(spark, output_dir, "corpus")
    lineage = {"documents": table_path(sf_dir, "documents")}
    for name, stage in STAGES:
        table = outputs.table(name)
        if not table.exists:
            with passing_checkpoints():
                table.replace(stage(spark, docs, sf_dir), lineage)
        elif table.notes != lineage:
            raise ValueError(
                f"{table.path} was made from {table.notes}; use a new output folder"
            )
        docs = table.read()
    return docs


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="the folder for the stages' results and the shards"
    )
    args = parser.parse_args()
    spark = build_session()
    shards_dir = f"{args.output_dir}/shards"
    sharded_df = run(spark, args.data_dir, args.output_dir)
    if not HadoopDirectory(spark, shards_dir).exists():
        write_shards(sharded_df, shards_dir)


if __name__ == "__main__":
    main()
