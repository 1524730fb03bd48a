"""Tests for launching jobs: the CLI, the shared directory and input validation."""

import shutil
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from wickline.__main__ import main
from wickline.catalog import jobs
from wickline.session import make_unique_path, get_shared_dir
from wickline.sources.files import HadoopDirectory
from wickline.sources.scratch import ScratchDirectory


def write_modified_candles(odd_dir, out_dir, transform):
    shutil.copytree(odd_dir, out_dir, dirs_exist_ok=True)
    pq.write_table(
        transform(pq.read_table(odd_dir / "candles.parquet")),
        out_dir / "candles.parquet",
    )
    return str(out_dir)


def test_cli_passes_options_and_saves_result(spark, odd_dir, tmp_path, capsys):
    options = [
        "--metrics",
        "inflow",
        "--start",
        "2024-12-31",
        "--result-dir",
        f"{tmp_path}/out",
    ]
    main(["scan_metric_range", str(odd_dir), *options])
    assert "inflow" in capsys.readouterr().out
    saved_pdf = pq.read_table(tmp_path / "out").to_pandas()
    assert set(saved_pdf.metric) == {"inflow"} and saved_pdf.start_time.nunique() == 24


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs())


def test_outputs_default_to_unique_paths_in_checkpoint_dir(spark):
    assert make_unique_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert make_unique_path(spark, "job") != make_unique_path(spark, "job")


def test_scratch_directory_cleans_up_on_exit_and_does_not_leak_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ScratchDirectory(session, "test") as scratch:
        materialized_df = scratch.keep(session.range(5).distinct())
        files = [
            HadoopDirectory(session, path) for path in materialized_df.inputFiles()
        ]
        assert materialized_df.count() == 5 and session.conf.get(conf_key, None) is None
    assert files and not any(file.exists() for file in files)


def test_stream_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="feed_messages"):
        jobs()["stream_bars"](spark, tmp_path)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    "name",
    ["clean_candles", "candle_feature_table"],
)
def test_missing_column_error_names_table_and_column(spark, odd_dir, tmp_path, name):
    data_dir = write_modified_candles(
        odd_dir, tmp_path, lambda table: table.drop_columns("start_time")
    )
    with pytest.raises(
        ValueError, match="Table candles lacks start_time; its columns are"
    ):
        jobs()[name](spark, data_dir)
