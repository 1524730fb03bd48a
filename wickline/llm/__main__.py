"""Run a text job from the command line: `python -m wickline.llm JOB DATA_DIR [options]`."""

from wickline.__main__ import main
from wickline.catalog import discover_jobs
from wickline.llm import jobs

if __name__ == "__main__":
    main(known=discover_jobs(jobs), program="python -m wickline.llm")
