"""Command line: ``python -m innsight nightly --input DIR --output DIR --run-date YYYY-MM-DD``.

Runs the nightly refresh (load, warehouse build, ten published reports) and
prints the published report row counts. ``--master`` and ``--checkpoint-dir``
are passed to the Spark session; on a cluster use spark-submit's own settings
instead and point ``spark.checkpoint.dir`` at shared storage.
"""

from __future__ import annotations

import argparse
from datetime import date

from innsight.plans.refresh import nightly_refresh
from innsight.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="innsight")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="load, build and publish the reports")
    nightly.add_argument("--input", required=True, help="folder of raw extracts, one <table>.parquet each")
    nightly.add_argument("--output", required=True, help="folder for tables and published reports")
    nightly.add_argument("--run-date", default=str(date.today()), help="warehouse run date (YYYY-MM-DD)")
    nightly.add_argument("--master", default=None)
    nightly.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, app_name="innsight-nightly", checkpoint_dir=args.checkpoint_dir)
    counts = nightly_refresh(spark, args.input, args.output, args.run_date)
    for row in counts.collect():
        print(f"{row.report_name}\t{row.row_count}")
    spark.stop()


if __name__ == "__main__":
    main()
