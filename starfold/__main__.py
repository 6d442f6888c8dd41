"""Command line: load a warehouse from a folder of feeds, or print one report.

    python -m starfold build FEEDS_DIR [--master local[8]]
    python -m starfold report NAME FEEDS_DIR [--limit 20]
    python -m starfold list
    python -m starfold dictionary
"""

from __future__ import annotations

import argparse
import inspect

from starfold.plans import change_jobs, feed_jobs, graph_jobs, layout_jobs, model_jobs, reports, stream_jobs, \
    text_jobs, warehouse

MODULES = (reports, model_jobs, warehouse, feed_jobs, change_jobs, graph_jobs, layout_jobs, stream_jobs, text_jobs)


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and list(sig.parameters)[:2] == ["spark", "source_dir"]
                    and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")):
                out[name] = fn
    return out


def main() -> None:
    parser = argparse.ArgumentParser(prog="starfold")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="load a new warehouse from raw feeds and print row counts")
    b.add_argument("feeds")
    r = sub.add_parser("report", help="run one job and print its first rows")
    r.add_argument("name")
    r.add_argument("feeds")
    r.add_argument("--limit", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    sub.add_parser("dictionary", help="print every warehouse column with its type, key role and description")
    for p in (b, r):
        p.add_argument("--master", default=None)
    args = parser.parse_args()
    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return
    if args.command == "dictionary":
        from starfold.schema import data_dictionary_rows
        for table, is_key, column, type_name, nullable, description, source in data_dictionary_rows():
            flags = ("key " if is_key else "") + ("" if nullable else "not null")
            print(f"{table:24s} {column:22s} {type_name:16s} {flags:14s} {description} ({source})")
        return
    from starfold.session import build_session
    spark = build_session(args.master)
    if args.command == "build":
        warehouse.build_warehouse(spark, args.feeds).show(truncate=False)
    else:
        jobs()[args.name](spark, args.feeds).show(args.limit, truncate=False)


if __name__ == "__main__":
    main()
