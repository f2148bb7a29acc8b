"""Run a named job over a folder of tables and write its answer as Parquet (to a new folder).

    python -m vidtally JOB TABLE_FOLDER OUTPUT_FOLDER

The session comes from ``SparkSession.builder`` (so ``spark-submit`` settings
apply); a plain ``python -m`` run gets a local session.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from vidtally.jobs import JOBS
from vidtally.session import local_session


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__.strip())
        print("jobs: " + ", ".join(sorted(JOBS)))
        return 2
    job, folder, out = argv
    spark = SparkSession.getActiveSession() or local_session()
    JOBS[job](spark, folder).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
