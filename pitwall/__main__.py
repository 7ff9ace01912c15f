"""Command line: run drops through the pipeline or print a report.

    python -m pitwall process-batch --archive DIR --warehouse URI --date 2024-03-03
    python -m pitwall replay --archive DIR --warehouse URI [--drop-by-drop]
    python -m pitwall resume --archive DIR --warehouse URI --upto 2024-12-08
    python -m pitwall report fastest_laps --archive DIR [--out URI]

Submit it with spark-submit on a cluster; the session settings come from
the cluster plus pitwall's defaults.
"""

from __future__ import annotations

import argparse

from pitwall import jobs
from pitwall.operators.tables import Warehouse
from pitwall.plans import batch
from pitwall.session import build_session
from pitwall.sources.archive import RawArchive
from pitwall.sources.files import DropFolders


def _source(spark, args):
    if args.format == "files":
        return DropFolders(spark, args.archive)
    return RawArchive(spark, args.archive)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pitwall")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("process-batch", "replay", "resume"):
        p = sub.add_parser(name)
        p.add_argument("--archive", required=True, help="archive folder or raw drop root")
        p.add_argument("--format", choices=("archive", "files"), default="archive")
        p.add_argument("--warehouse", required=True, help="root URI of the stored tables")
        p.add_argument("--source-label", default=jobs.DATA_SOURCE)
        p.add_argument("--catalog-prefix", default=None)
        if name == "process-batch":
            p.add_argument("--date", required=True)
            p.add_argument("--validate", action="store_true")
        if name == "replay":
            p.add_argument("--drop-by-drop", action="store_true")
        if name == "resume":
            p.add_argument("--upto", required=True)
    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("--archive", required=True)
    rep.add_argument("--out", default=None, help="write Parquet here instead of printing")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        df = getattr(jobs, args.name)(spark, args.archive)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return
    source = _source(spark, args)
    wh = Warehouse(spark, args.warehouse)
    if args.command == "process-batch":
        counts = batch.process_batch(source, wh, args.source_label, args.date,
                                     catalog_prefix=args.catalog_prefix, validate=args.validate)
    elif args.command == "replay":
        counts = batch.replay_all_drops(source, wh, args.source_label,
                                        one_pass=not args.drop_by_drop)
    else:
        counts = batch.resume_after_stop(source, wh, args.source_label, args.upto)
    for row in counts:
        print(*row, sep="\t")


if __name__ == "__main__":
    main()
