"""Command line: run one report over a folder of tables and write the result.

    python -m pluvio <report> --tables /data/weather --out /out/report [--format parquet|csv]
    python -m pluvio --list
"""

from __future__ import annotations

import argparse
import sys

from pluvio.plans import (
    climate, current, extremes, hourly, ingest, labels, landings, nowcast, observations, quality, storms, temperature, validation, wind,
)


def reports() -> dict:
    """Report name -> job taking (spark, tables folder)."""
    modules = [temperature, wind, extremes, labels, observations, landings, current, ingest, nowcast, quality, climate, storms, hourly, validation]
    out = {}
    for module in modules:
        for attr in dir(module):
            if attr.startswith("run_"):
                out[attr[len("run_"):]] = getattr(module, attr)
    return out


def main(argv: list[str] | None = None) -> int:
    jobs = reports()
    parser = argparse.ArgumentParser(prog="pluvio", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", nargs="?", choices=sorted(jobs), help="report to run")
    parser.add_argument("--tables", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.tables and args.out):
        parser.error("--tables and --out are required")

    from pluvio.session import build_session
    from pluvio.sources.sinks import write_csv, write_table

    spark = build_session(f"pluvio-{args.report}")
    result = jobs[args.report](spark, args.tables)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        write_table(result, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
