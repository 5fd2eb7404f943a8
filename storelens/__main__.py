"""Command line: run one report over a data folder and store its result.

    python -m storelens list
    python -m storelens run monthly_revenue_trend /data/shop /data/reports/monthly_revenue_trend
    python -m storelens run kpi_summary /data/shop /data/reports/kpi --start 2024-04-01 --end 2024-06-30 --city Kelmora
    python -m storelens run customer_features /data/shop /data/out/features --master yarn --partitions 2000
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from storelens.plans import jobs


def available_reports() -> list[str]:
    """Report jobs: public functions of `storelens.plans.jobs` taking (spark, path)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "path"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report jobs")
    run = sub.add_parser("run", help="run one report and write it as Parquet")
    run.add_argument("report")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--partitions", type=int, help="spark.sql.shuffle.partitions")
    run.add_argument("--start", type=dt.date.fromisoformat, help="first order date of a filtered report")
    run.add_argument("--end", type=dt.date.fromisoformat, help="last order date of a filtered report")
    run.add_argument("--city", action="append", dest="cities", help="shopper city of a filtered report; may be repeated")
    run.add_argument("--as-of", type=dt.datetime.fromisoformat, help="snapshot date of a customer report")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(available_reports()))
        return 0
    if args.report not in available_reports():
        print(f"unknown report {args.report!r}; see `python -m storelens list`", file=sys.stderr)
        return 2
    report = getattr(jobs, args.report)
    options = {name: getattr(args, name) for name in ("start", "end", "cities", "as_of") if getattr(args, name) is not None}
    unused = options.keys() - inspect.signature(report).parameters.keys()
    if unused:
        print(f"{args.report} does not take {', '.join(sorted(unused))}", file=sys.stderr)
        return 2
    from storelens.session import build_session, release_work_tables

    spark = build_session(master=args.master, shuffle_partitions=args.partitions)
    report(spark, args.data_dir, **options).write.mode("overwrite").parquet(args.out)
    release_work_tables(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
