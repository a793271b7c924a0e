"""Command line: run a refresh or a single job.

    python -m starflow refresh --landing DIR --lake DIR [--buckets N] [--full]
    python -m starflow job NAME --landing DIR --output DIR

``refresh`` processes the landing tables incrementally into the lake (bronze,
silver, gold) and prints the per-table row counts; ``--full`` writes a fresh
lake under ``spark.checkpoint.dir`` instead.  ``job`` runs one job of
:mod:`starflow.jobs` and writes its result as Parquet to a new folder (an
existing folder is an error, never overwritten).
"""

from __future__ import annotations

import argparse

from starflow import jobs
from starflow.session import build_session
from starflow.sources.landing import ENTITIES
from starflow.streaming.refresh import Lake, Refresh, full_refresh, landing_glob


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starflow")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="incremental refresh of bronze, silver and gold")
    r.add_argument("--landing", required=True, help="folder with landing_<table>.parquet")
    r.add_argument("--lake", help="lake root on shared storage (incremental mode)")
    r.add_argument("--buckets", type=int, default=64)
    r.add_argument("--full", action="store_true", help="rebuild into a fresh lake")
    j = sub.add_parser("job", help="run one job and write its result")
    j.add_argument("name")
    j.add_argument("--landing", required=True)
    j.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = build_session("starflow")
    if args.command == "refresh":
        if args.full or not args.lake:
            counts = full_refresh(spark, args.landing, buckets=args.buckets)
        else:
            refresh = Refresh(spark, {e: landing_glob(args.landing, e) for e in ENTITIES},
                              Lake(args.lake), buckets=args.buckets)
            refresh.run()
            refresh.register()
            counts = refresh.row_counts()
        counts.show(50, truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.landing).write.parquet(args.output)


if __name__ == "__main__":
    main()
