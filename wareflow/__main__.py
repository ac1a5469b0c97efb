"""Command line: ``spark-submit -m wareflow <command> ...`` or ``python -m wareflow``.

Commands:

* ``refresh --inputs DIR --root DIR``: land the staged batches of ``DIR``, merge them
  into the raw zone under ``--root`` (resuming a landed run that was not loaded),
  advance the marks and build the processed zone; prints the quality report.
* ``build --inputs DIR --root DIR --table NAME``: build one processed table.
* ``extract --inputs DIR --root DIR --table NAME [--full]``: land one source table.
* ``job NAME --inputs DIR``: run one ready-made job and show its first rows.

Warehouse roots should live on storage every executor sees (HDFS, object store).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from wareflow.model import STAGED_BATCHES
from wareflow.plans.jobs import build_processed_table, extract_to_landing, open_warehouse, refresh_warehouse, rule_set
from wareflow.queries.inputs import table


def _jobs():
    from wareflow.queries import cleaning, extracts, landing, merges, quality, streams, warehouse
    out = {}
    for module in (cleaning, extracts, landing, merges, quality, streams, warehouse):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_") \
                    and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2 \
                    and fn.__code__.co_varnames[:2] == ("spark", "folder"):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wareflow", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh")
    p.add_argument("--inputs", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--no-resume", action="store_true")
    p.add_argument("--batch-id", help="name of the staged batches; a batch already loaded is not loaded again")
    p = sub.add_parser("build")
    p.add_argument("--inputs", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--table", required=True, choices=["dim_customers", "dim_products", "fact_sales"])
    p = sub.add_parser("extract")
    p.add_argument("--inputs", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--full", action="store_true")
    for name in ("refresh", "build", "extract"):
        sub.choices[name].add_argument("--ui", action="store_true", help="start Spark's web UI")
        sub.choices[name].add_argument("--whole-raw-tables", action="store_true",
                                       help="store raw order tables unpartitioned (every merge rewrites them)")
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("--inputs", required=True)
    p.add_argument("--rows", type=int, default=20)
    p.add_argument("--ui", action="store_true", help="start Spark's web UI")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = (SparkSession.builder.appName(f"wareflow-{args.command}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    monthly = not getattr(args, "whole_raw_tables", False)
    if args.command == "refresh":
        wh = open_warehouse(spark, args.root, args.inputs, month_partitions=monthly)
        batches = {raw: table(spark, args.inputs, staged) for raw, staged in STAGED_BATCHES.items()}
        result = refresh_warehouse(spark, wh, batches, resume=not args.no_resume, batch_id=args.batch_id)
        result.report.show(100, truncate=False)
    elif args.command == "build":
        wh = open_warehouse(spark, args.root, args.inputs, month_partitions=monthly)
        _, report = build_processed_table(spark, wh, args.table, rule_set(wh))
        report.show(100, truncate=False)
    elif args.command == "extract":
        wh = open_warehouse(spark, args.root, args.inputs, month_partitions=monthly)
        names = {args.table, "order_headers"} if args.table == "order_lines" else {args.table}
        source = {n: table(spark, args.inputs, n) for n in names}
        ex = extract_to_landing(spark, wh, args.table, source, "full" if args.full else "incremental")
        print(f"landed {ex.landing.rows} row(s) at {ex.landing.path}; mark {ex.old_mark} -> {ex.new_mark}")
    else:
        jobs = _jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; one of: {', '.join(sorted(jobs))}")
        jobs[args.name](spark, args.inputs).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
