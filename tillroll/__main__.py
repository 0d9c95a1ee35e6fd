"""Command line: build the layers, run a configured job or check sources.

    python -m tillroll build SOURCE_DIR [--target DIR]
    python -m tillroll config NAME_OR_YAML SOURCE_DIR [--target DIR]
    python -m tillroll check SOURCE_DIR [--target DIR]

``build`` and ``check`` exit with status 1 when a data test fails.  The
target folder defaults to a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from tillroll.operators import quality
from tillroll.session import build_session, run_dir
from tillroll.sources import Sources, Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build every layer, then run the data tests")
    b.add_argument("source_dir")
    c = sub.add_parser("config", help="run a configured bronze-silver-gold job")
    c.add_argument("config")
    c.add_argument("source_dir")
    k = sub.add_parser("check", help="run the source key and quality checks")
    k.add_argument("source_dir")
    for p in (b, c, k):
        p.add_argument("--target", default=None)
    args = parser.parse_args(argv)

    spark = build_session()
    wh = Warehouse(spark, args.target or run_dir(spark, args.command))
    src = Sources(spark, args.source_dir)
    try:
        if args.command == "build":
            from tillroll.plans.maintenance import build_all
            report = build_all(wh, src)
            report.show(truncate=False)
            quality.gate(report, "test_name")
        elif args.command == "config":
            from tillroll.plans.configured import load_config, run_pipeline
            run = run_pipeline(spark, load_config(args.config), args.source_dir, wh)
            for layer, table, rows in run.counts:
                print(f"{layer:7s} {table:32s} {rows}")
        else:
            from tillroll.plans.etl import dq_source_keys_job, raw_checks
            keys = dq_source_keys_job(spark, args.source_dir)
            report = keys.unionByName(quality.report(raw_checks(src)))
            wh.write(report, "gold", "dq_report", "overwrite")
            report = wh.read("gold", "dq_report")
            report.show(truncate=False)
            quality.gate(report)
    except quality.DataQualityError as exc:
        print(exc, file=sys.stderr)
        return 1
    print(f"tables written below {wh.root}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
