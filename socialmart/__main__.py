"""Command line for schedulers: ``python -m socialmart <command> ...``, or
``spark-submit --py-files socialmart.zip socialmart/__main__.py <command> ...`` on a cluster.

Commands:

* ``daily-refresh --source DIR|JDBC-URL --warehouse DIR --as-of TIME [--load append|once|increment]``
* ``replay --source DIR --warehouse DIR``
* ``replicate --source DIR --warehouse DIR --table NAME [--target NAME]``
* ``create-tables --warehouse DIR [--replace]``

``daily-refresh`` reads a folder of Parquet extracts or, from a ``jdbc:`` URL, the database
itself; ``--properties FILE`` names a JSON file with the connection's user, password and
driver, and ``--users-table users`` stages a table of current users.

The exit status is 0 on success and the error propagates otherwise, so a scheduler's
retry reruns the command; ``daily-refresh`` resumes after its last finished stage.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from socialmart.plans import jobs
from socialmart.session import apply_scale_settings, use_utc
from socialmart.sources.jdbc import Database
from socialmart.sources.warehouse import Warehouse


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="socialmart")
    sub = p.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily-refresh", help="load facts, stage and merge users, rebuild scores")
    d.add_argument("--source", required=True)
    d.add_argument("--warehouse", required=True)
    d.add_argument("--as-of", required=True, help="load time, e.g. 2024-05-01T00:00:00Z")
    d.add_argument("--load", default="append", choices=jobs.LOAD_MODES)
    d.add_argument("--properties", help="JSON file with the properties of a database connection")
    d.add_argument("--users-table", default=jobs.SNAPSHOTS_TABLE)
    r = sub.add_parser("replay", help="apply every daily user extract in order")
    r.add_argument("--source", required=True)
    r.add_argument("--warehouse", required=True)
    c = sub.add_parser("replicate", help="copy one source table into the warehouse")
    c.add_argument("--source", required=True)
    c.add_argument("--warehouse", required=True)
    c.add_argument("--table", required=True)
    c.add_argument("--target")
    t = sub.add_parser("create-tables", help="create the declared tables, keeping existing ones")
    t.add_argument("--warehouse", required=True)
    t.add_argument("--replace", action="store_true")
    for s in (d, r, c, t):
        s.add_argument("--shuffle-partitions", type=int, default=None)
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"socialmart-{args.command}").getOrCreate()
    apply_scale_settings(spark, args.shuffle_partitions)
    use_utc(spark)
    wh = Warehouse(spark, args.warehouse)
    if args.command == "daily-refresh":
        source = args.source
        if source.startswith("jdbc:"):
            source = Database(source, json.loads(Path(args.properties).read_text()) if args.properties else {})
        out = jobs.daily_refresh(spark, source, wh, args.as_of, load=args.load,
                                 users_table=args.users_table)
        print(f"engagement rows: {out.count()}")
    elif args.command == "replay":
        out = jobs.scd2_replay(spark, args.source, wh)
        print(f"history rows: {out.count()}")
    elif args.command == "replicate":
        out = jobs.replicate_table(spark, args.source, wh, args.table, args.target)
        print(f"copied rows: {out.count()}")
    elif args.command == "create-tables":
        for path in wh.create_tables(replace=args.replace):
            print(path)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
