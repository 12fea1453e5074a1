"""Run a job from the command line, e.g. under spark-submit or a scheduler.

    python -m plantsync sync    --tables /data/erp
    python -m plantsync purge   --tables /data/erp --as-of 2026-12-31
    python -m plantsync recipes --tables /data/erp
    python -m plantsync cycle   --tables /data/erp --as-of 2026-12-31
    python -m plantsync validate --tables /data/erp
    python -m plantsync refresh --tables /data/erp
    python -m plantsync merge   --tables /data/erp

With ``--state /data/state``, a run reads the reporting tables as the last run
recorded there left them, and records its own; without it, those of --tables.
``--corrections codes.csv`` replaces the built-in list of code corrections in ``recipes`` and ``cycle``.
Outputs go to a new folder under the session's ``spark.checkpoint.dir``;
the folder and the run's counts are printed as one JSON line.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from plantsync.operators.recipes import BOARD_CODE_CORRECTIONS
from plantsync.plans import jobs, repairs
from plantsync.session import build_session
from plantsync.sources import new_run_dir
from plantsync.sources.corrections import read_corrections
from plantsync.sources.state import latest_state, state_after, tables_after, write_state


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="plantsync", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["sync", "purge", "recipes", "cycle", "validate", "refresh", "merge"])
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet for every table")
    parser.add_argument("--state", default=None, help="folder of run records; each run goes on from the last one's tables")
    parser.add_argument("--as-of", default=None, help="retention date, yyyy-MM-dd (default: today)")
    parser.add_argument("--corrections", default=None, help="CSV file of code corrections with the header old,new")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"plantsync-{args.job}", master=args.master)
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.date.today()
    number, before = latest_state(spark, args.state) if args.state else (-1, None)
    tables = tables_after(spark, args.tables, before, args.tables)
    corrections = read_corrections(spark, args.corrections) if args.corrections else BOARD_CODE_CORRECTIONS
    out = new_run_dir(spark, args.job)
    run = {
        "sync": lambda: jobs.sync_work_items(spark, tables, out),
        "purge": lambda: jobs.purge_completed(spark, tables, out, as_of),
        "recipes": lambda: jobs.sync_recipes(spark, tables, out, corrections),
        "cycle": lambda: jobs.cycle_job(spark, tables, out, as_of, corrections),
        "validate": lambda: jobs.validate_extracts(spark, tables, out),
        "refresh": lambda: repairs.refresh_work_items(spark, tables, out),
        "merge": lambda: repairs.merge_duplicate_work_items(spark, tables, out),
    }
    res = run[args.job]()
    report = {"location": res.location, "tables": res.tables, "counts": res.counts, "last_id": res.last_id}
    if args.state and args.job != "validate":
        write_state(spark, args.state, number + 1, state_after(before, res))
    print(json.dumps(report, default=str))
    return report


if __name__ == "__main__":
    main()
