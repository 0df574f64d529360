"""Run one job from the command line.

    python -m corpusflow <job> <tables_dir> [--out PATH] [--show N]

``<job>`` is the name of a job function in ``corpusflow.plans`` (for example
``journal_run_report`` or ``layout_analysis``); ``--list`` prints them all.
The result is written as Parquet to ``--out`` or its first rows are shown.

Three jobs take options of their own, which ``python -m corpusflow <job> --help`` explains:

    harvest <tables_dir> --store PATH [--tag TAG] [--since DAY] [--until DAY]
    campaign <tables_dir> [--tag TAG] [--stages STAGE ...] [--journal NAME] [--day DAY] [--limit N]
    import <export>
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from corpusflow.plans import campaign_harvest, catalog, harvest
from corpusflow.sinks.versions import VersionedStore
from corpusflow.sources.tables import read_table

PLAN_MODULES = ("campaign_harvest", "catalog", "harvest", "layout", "text", "reports", "streams", "plugins")


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"corpusflow.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not fname.startswith("_") and params == ["spark", "tables_dir"]:
                found[fname] = fn
    return found


def _harvest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Harvest each day since the last one stored, or since --since, and store the result as the next version."""
    store = VersionedStore(spark, args.store)
    latest = store.latest()
    after_last = dt.date.fromisoformat(latest.notes["last_day"]) + dt.timedelta(days=1) if latest else campaign_harvest.FIRST_DAY
    inputs = harvest.HarvestInputs(spark, args.tables_dir)
    return campaign_harvest.harvest_days(inputs, store, args.since or after_last, args.until or dt.date.today(), args.tag)


def _campaign(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Lay out the numbered batches of a campaign."""
    articles = read_table(spark, args.tables_dir, "article_catalog")
    return catalog.lay_out_campaign(articles, args.tag, args.stages, args.journal, args.day, args.limit)


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the catalog's JSON-lines export into tables."""
    return catalog.import_export(spark, args.tables_dir)


def _run_with_options(job: str, argv: list[str]) -> None:
    run = {"harvest": _harvest, "campaign": _campaign, "import": _import}[job]
    parser = argparse.ArgumentParser(prog=f"corpusflow {job}", description=run.__doc__)
    parser.add_argument("tables_dir", help="folder of the input tables" if job != "import" else "the export, a file or folder")
    _add_output(parser)
    day = dt.date.fromisoformat
    if job != "import":
        parser.add_argument("--tag", default=harvest.TAG, help="the campaign")
    if job == "harvest":
        parser.add_argument("--store", required=True, help="folder that keeps stage state, ledger and totals between runs")
        parser.add_argument("--since", type=day, help="first day (default: the one after the last stored)")
        parser.add_argument("--until", type=day, help="last day (default: today)")
    if job == "campaign":
        parser.add_argument("--stages", nargs="+", help="stages to plan (default: all)")
        parser.add_argument("--journal", help="only articles of this journal")
        parser.add_argument("--day", type=day, default=catalog.BATCH_DAY, help="day that batches are named after")
        parser.add_argument("--limit", type=int, default=catalog.BATCH_LIMIT, help="jobs in a batch")
    args = parser.parse_args(argv)
    _deliver(run(SparkSession.builder.appName(f"corpusflow-{job}").getOrCreate(), args), args)


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")


def _deliver(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in ("harvest", "campaign", "import"):
        _run_with_options(argv[0], argv[1:])
        return
    parser = argparse.ArgumentParser(prog="corpusflow", description="Run one corpusflow job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    _add_output(parser)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name}: {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = SparkSession.builder.appName(f"corpusflow-{args.job}").getOrCreate()
    _deliver(registry[args.job](spark, args.tables_dir), args)


if __name__ == "__main__":
    main()
