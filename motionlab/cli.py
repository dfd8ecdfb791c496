"""Command-line entry point for the batch jobs.

    spark-submit --py-files motionlab.zip motionlab/cli.py ingest --logs /shared/logs --table /shared/readings
    python -m motionlab.cli profile --readings /shared/readings --activities /shared/activity_codes --out /shared/profile

Each command reads its inputs from the given paths, runs one job and writes its
result as Parquet (or prints the small report).  The Spark session comes from the
environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("motionlab").getOrCreate()


def _grid(text: str) -> list[int]:
    return [int(v) for v in text.split(",") if v]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="motionlab")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="validate raw log files into the readings table")
    p.add_argument("--logs", required=True, help="log root; files sit two folder levels below it")
    p.add_argument("--table", required=True, help="readings table location (replaced)")

    p = sub.add_parser("profile", help="per subject, activity, device and sensor axis profile")
    p.add_argument("--readings", required=True)
    p.add_argument("--activities", required=True, help="activity dimension as Parquet")
    p.add_argument("--out", required=True)

    p = sub.add_parser("prepare", help="build model examples and write train and validation folders")
    p.add_argument("--readings", required=True)
    p.add_argument("--activities", required=True)
    p.add_argument("--train", required=True)
    p.add_argument("--valid", required=True)
    p.add_argument("--keywords", default="eating")
    p.add_argument("--window", type=int, default=5)
    p.add_argument("--valid-share", type=float, default=0.2)
    p.add_argument("--seed", type=int, default=1)

    p = sub.add_parser("tune-trees", help="tune a random forest and boosted trees on example folders")
    p.add_argument("--train", required=True)
    p.add_argument("--valid", required=True)
    p.add_argument("--folds", type=int, default=5)
    p.add_argument("--num-trees", type=_grid, default=[10, 100])
    p.add_argument("--max-depth", type=_grid, default=[5, 10])

    p = sub.add_parser("rank", help="train four classifiers on example folders and rank them")
    p.add_argument("--train", required=True)
    p.add_argument("--valid", required=True)
    p.add_argument("--folds", type=int, default=5)

    args = parser.parse_args(argv)
    spark = _session()

    if args.command == "ingest":
        from motionlab.plans.ingest import ingest_log_folder
        _, report = ingest_log_folder(spark, args.logs, args.table)
        print(json.dumps(report.__dict__))
    elif args.command == "profile":
        from motionlab.operators.profile import profile_readings
        readings = spark.read.parquet(args.readings)
        activities = spark.read.parquet(args.activities)
        profile_readings(readings, activities).write.mode("overwrite").parquet(args.out)
    elif args.command == "prepare":
        from motionlab.plans.training import prepare_training_examples
        prepare_training_examples(spark.read.parquet(args.readings), spark.read.parquet(args.activities),
                                  args.train, args.valid, keywords=args.keywords.split(","), size=args.window,
                                  weights=(1 - args.valid_share, args.valid_share), seed=args.seed)
    elif args.command == "tune-trees":
        from motionlab.plans.training import tune_tree_models
        table, counts = tune_tree_models(spark, args.train, args.valid, args.folds,
                                         {"numTrees": args.num_trees}, {"maxDepth": args.max_depth})
        print(json.dumps(counts))
        table.show(truncate=False)
    elif args.command == "rank":
        from motionlab.operators.models import splits
        from motionlab.plans.training import rank_four_models
        from motionlab.sources.examples import read_example_folders
        train, valid = splits(read_example_folders(spark, args.train, args.valid))
        table, chosen = rank_four_models(train, valid, args.folds)
        print(json.dumps(chosen))
        table.show(truncate=False)


if __name__ == "__main__":
    main()
