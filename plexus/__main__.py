"""Run one job on a folder of tables from the command line.

    python -m plexus social.top_friend_pairs /data/tables --show 10
    spark-submit --py-files plexus.zip plexus/__main__.py films.genre_avg_ratings /data/tables --out /data/out/genres

The job is ``<module>.<function>`` from ``plexus.plans`` (social, business,
films, learning, posts), called as ``function(spark, tables_dir)``. Its result
is shown, or written as parquet to a new folder with ``--out``. Jobs that
write their own files need ``--checkpoint-dir`` (or ``spark.checkpoint.dir``)
to name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import importlib

from plexus.session import build_session

PLAN_MODULES = ("social", "business", "films", "learning", "posts")


def _job(name: str):
    module_name, _, function_name = name.partition(".")
    if module_name not in PLAN_MODULES or not function_name or function_name.startswith("_"):
        raise SystemExit(f"unknown job {name!r}; use <module>.<function> with module in {PLAN_MODULES}")
    module = importlib.import_module(f"plexus.plans.{module_name}")
    job = getattr(module, function_name, None)
    if not callable(job):
        raise SystemExit(f"plexus.plans.{module_name} has no job {function_name!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plexus", description="Run one plexus job on a folder of tables.")
    parser.add_argument("job", help="<module>.<function>, e.g. social.top_friend_pairs")
    parser.add_argument("tables_dir", help="folder holding <name>.parquet tables")
    parser.add_argument("--out", help="write the result as parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job outputs")
    args = parser.parse_args(argv)

    job = _job(args.job)
    spark = build_session(f"plexus {args.job}")
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
