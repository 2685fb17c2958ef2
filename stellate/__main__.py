"""Run one warehouse job: ``python -m stellate JOB FOLDER [ROWS]``."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from .catalog import JOBS


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print("usage: python -m stellate JOB FOLDER [ROWS]\njobs: " + ", ".join(sorted(JOBS)))
        return 2
    spark = SparkSession.builder.appName(f"stellate {argv[0]}").getOrCreate()
    JOBS[argv[0]](spark, argv[1]).show(int(argv[2]) if len(argv) > 2 else 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
