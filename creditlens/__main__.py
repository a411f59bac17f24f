"""Run the resumable scoring job from the command line.

    python -m creditlens --source /data/loans --root /shared/scoring-2027-01 [--compact]

Stages already stored under ``--root`` are reused; ``--stop-after`` ends the
run after a stage. The submission folder is printed at the end.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from creditlens.operators.export import latest_submission
from creditlens.plans.scoring_job import STAGES, ScoringJob
from creditlens.plans.training import TrainingSettings


def main(argv: list[str] | None = None) -> ScoringJob:
    parser = argparse.ArgumentParser(prog="python -m creditlens", description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="folder with the eight raw tables")
    parser.add_argument("--root", required=True, help="shared folder for the job's stored outputs")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"],
                        help="format of the raw tables (<name>.parquet or <name>.csv)")
    parser.add_argument("--compact", action="store_true", help="30-tree boosters instead of 1000/600")
    parser.add_argument("--use", default="ensemble", choices=["ensemble", "lgb", "xgb"],
                        help="score series to export")
    parser.add_argument("--stop-after", choices=STAGES, help="stop after this stage")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName("creditlens").getOrCreate()
    settings = TrainingSettings.compact() if args.compact else TrainingSettings()
    job = ScoringJob(spark, args.source, args.root, settings, use=args.use,
                     source_format=args.format)
    ran = job.run(stop_after=args.stop_after)
    logging.getLogger("creditlens").info("stages run: %s", ", ".join(ran) or "none")
    if args.stop_after in (None, "export"):
        print(latest_submission(spark, job.root) or "")
    return job


if __name__ == "__main__":
    main().spark.stop()
