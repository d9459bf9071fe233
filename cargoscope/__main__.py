"""Command line: list, run, or explain the standard jobs.

    python -m cargoscope list
    python -m cargoscope run carrier_report --tables /data/tables --show 20
    python -m cargoscope run rollup_refresh --tables /data/tables --out /data/out/rollup
    python -m cargoscope explain customer_churn --tables /data/tables
    python -m cargoscope write refresh_rollups --tables /data/tables --out /data/rollups
"""

from __future__ import annotations

import argparse

from cargoscope.plans.catalog import JOBS
from cargoscope.plans.writes import WRITERS
from cargoscope.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen command."""
    p = argparse.ArgumentParser(prog="cargoscope")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    for name in ("run", "explain"):
        s = sub.add_parser(name)
        s.add_argument("job", choices=sorted(JOBS))
        s.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
        s.add_argument("--master", default=None)
        if name == "run":
            s.add_argument("--show", type=int, default=20)
            s.add_argument("--out", default=None, help="write the result as Parquet here")
    w = sub.add_parser("write")
    w.add_argument("pipeline", choices=sorted(WRITERS))
    w.add_argument("--tables", required=True)
    w.add_argument("--out", required=True, help="folder for the results (new sub-folders only)")
    w.add_argument("--master", default=None)
    a = p.parse_args(argv)
    if a.cmd == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(a.master)
    if a.cmd == "write":
        WRITERS[a.pipeline](spark, a.tables, a.out)
        return
    df = JOBS[a.job](spark, a.tables)
    if a.cmd == "explain":
        df.explain("formatted")
    elif a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
