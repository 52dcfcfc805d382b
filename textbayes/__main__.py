"""Jobs from the command line: ``python -m textbayes JOB PATH`` or ``spark-submit textbayes/__main__.py JOB PATH``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from textbayes.plans import folders


def arguments(given: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="textbayes", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)
    train = jobs.add_parser("train-evaluate", help="train on part of labelled lines and report on the rest")
    train.add_argument("path", help="text file or folder of label,\"text\" lines")
    train.add_argument("--seed", type=int, default=42)
    train.add_argument("--percent", type=int, default=70, help="share of lines to train on")
    count = jobs.add_parser("count-words", help="write (word,count) files")
    count.add_argument("path", help="text file or folder of labelled lines")
    count.add_argument("output")
    export = jobs.add_parser("export-subjects", help="write label,\"subject\" lines of mail folders")
    export.add_argument("path", help="folder of mail folders")
    export.add_argument("output")
    export.add_argument("classes", nargs="+", metavar="FOLDER=LABEL")
    export.add_argument("--headers-only", action="store_true", help="leave out Subject: lines in bodies")
    return parser.parse_args(given)


def main(given: list[str] | None = None) -> None:
    args = arguments(given)
    spark = SparkSession.builder.appName(f"textbayes {args.job}").getOrCreate()
    if args.job == "train-evaluate":
        folders.train_evaluate(spark, args.path, seed=args.seed, pct=args.percent).show(truncate=False)
    elif args.job == "count-words":
        folders.count_words(spark, args.path, args.output)
    else:
        classes = dict(pair.split("=", 1) for pair in args.classes)
        folders.export_subjects(spark, args.path, classes, args.output, args.headers_only)


if __name__ == "__main__":
    main()
