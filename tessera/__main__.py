"""Command line: run one job and write its result.

    python -m tessera top-rated RATINGS MOVIES OUTPUT [--threshold 4.0]
    python -m tessera run MODULE.JOB TABLES_DIR OUTPUT [--format parquet]

``top-rated`` reads ratings and movies text files (or Parquet tables with a
``line`` column) and writes ``movie_id,mean_rating,title`` lines under
OUTPUT.  ``run`` calls ``tessera.plans.MODULE.JOB(spark, TABLES_DIR)`` and
writes the returned rows to OUTPUT.  Both work the same under
``spark-submit``; the master and resources come from the submit settings.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    top = sub.add_parser("top-rated", help="movies rated above a threshold, with titles")
    top.add_argument("ratings")
    top.add_argument("movies")
    top.add_argument("output")
    top.add_argument("--threshold", type=float, default=4.0)
    run = sub.add_parser("run", help="run a job from tessera.plans")
    run.add_argument("job", help="MODULE.JOB, for example payments.user_payment_totals")
    run.add_argument("tables_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"tessera-{args.command}")
    if args.command == "top-rated":
        from tessera.plans.ratings import top_rated_movies_job
        top_rated_movies_job(spark, args.ratings, args.movies, args.output, args.threshold)
    else:
        module_name, job_name = args.job.rsplit(".", 1)
        job = getattr(importlib.import_module(f"tessera.plans.{module_name}"), job_name)
        job(spark, args.tables_dir).write.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
