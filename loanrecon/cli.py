"""Command line for the stored jobs (run with ``spark-submit`` or ``python -m``).

    python -m loanrecon.cli month-end --tables /data/close --store /shared/recon --date-key 20171231
    python -m loanrecon.cli all-month-ends --tables /data/close --store /shared/recon

``--tables`` is a folder of ``<name>.parquet`` inputs; ``--table name=path``
overrides single inputs (for example a ledger stored by ``date_key``).
``--store`` must be a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from loanrecon.config import DEFAULT_CONFIG, REAL_ESTATE_CATEGORIES
from loanrecon.plans import jobs
from loanrecon.session import with_recommended_settings
from loanrecon.sources.readers import load_tables, table_paths


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="loanrecon", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["month-end", "all-month-ends", "rerun"])
    parser.add_argument("--tables", required=True, help="folder of <name>.parquet inputs")
    parser.add_argument("--table", action="append", default=[], metavar="NAME=PATH", help="override one input")
    parser.add_argument("--store", required=True, help="shared folder for the stored tables")
    parser.add_argument("--date-key", type=int, default=DEFAULT_CONFIG.date_key)
    parser.add_argument("--real-estate-only", action="store_true", help="keep the nine real-estate categories")
    parser.add_argument("--unmatched-status", default=None, help="status written for loans no review matched")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = with_recommended_settings(SparkSession.builder.appName("loanrecon")).getOrCreate()
    locations = table_paths(args.tables)
    for item in args.table:
        name, _, path = item.partition("=")
        locations[name] = path
    cfg = DEFAULT_CONFIG.for_date(args.date_key)
    if args.real_estate_only or args.unmatched_status:
        from dataclasses import replace

        cfg = replace(
            cfg,
            only_categories=REAL_ESTATE_CATEGORIES if args.real_estate_only else None,
            unmatched_status=args.unmatched_status,
        )
    tables = load_tables(spark, locations)
    if args.job == "month-end":
        stored = jobs.month_end_reconciliation(tables, args.store, cfg)
    elif args.job == "all-month-ends":
        stored = jobs.reconcile_all_month_ends(tables, args.store, cfg)
    else:
        stored = jobs.rerun_overwrite(tables, args.store, cfg, runs=(cfg.date_key,))
    print(f"stored {stored.count()} portfolio rows under {args.store}")


if __name__ == "__main__":
    main()
