"""Run a job from the command line: `python -m wickline JOB DATA_DIR [options]`.

Each job's CLI options are derived from the keyword arguments of its function.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence

from wickline.catalog import Job, jobs
from wickline.session import build_session
from wickline.streaming.runner import Pace


def main(
    argv: Sequence[str] | None = None,
    known: Mapping[str, Job] | None = None,
    program: str = "python -m wickline",
) -> None:
    """Run the job specified in `argv` and show the first rows of its result."""
    known = known or jobs()
    options = vars(_build_parser(known, program).parse_args(argv))
    job = known[options.pop("job")]
    master = options.pop("master")
    n_rows = options.pop("show")
    result_dir = options.pop("result_dir")
    spark_conf = dict(entry.split("=", 1) for entry in options.pop("conf"))
    if "files_per_batch" in options:
        options["pace"] = Pace(
            *(options.pop(field.name) for field in dataclasses.fields(Pace))
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    spark = build_session(master, spark_conf)
    result_df = job(spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    result_df.show(n_rows)


def _build_parser(known: Mapping[str, Job], program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=__doc__.splitlines()[0])
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in known.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.add_argument("data_dir", help="the folder with the raw tables")
        _add_job_options(subparser, job)
        general = subparser.add_argument_group("general options")
        general.add_argument(
            "--result-dir", help="a new folder to save the result to, as Parquet"
        )
        general.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        general.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        general.add_argument(
            "--conf", action="append", default=[], metavar="NAME=VALUE"
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, Pace):
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all that landed"
            )
            parser.add_argument("--interval", help="keep running, as in '1 minute'")
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            help_text = f"default: {' '.join(map(str, default))}"
            arg_type = type(default[0])
            parser.add_argument(
                flag, nargs="+", type=arg_type, default=default, help=help_text
            )
        else:
            arg_type, help_text = (
                (str, None)
                if default is None
                else (type(default), f"default: {default}")
            )
            parser.add_argument(flag, type=arg_type, default=default, help=help_text)


if __name__ == "__main__":
    main()
