"""Command-line entry points for the jobs, for ``spark-submit`` or ``python -m prodflow``.

    python -m prodflow brand-report --database laptops_db --table laptops_json --output_path s3://.../by_brand
    python -m prodflow opsys-report --database laptops_db --table laptops_json --output_path s3://.../by_opsys
    python -m prodflow crawl --raw_path s3://.../raw/product_records --database laptops_db
    python -m prodflow publish --exports s3://.../exports --stream_path s3://.../stream
    python -m prodflow land --stream_path s3://.../stream --landing s3://.../landing [--available_now]
    python -m prodflow sql --query "SELECT ..."

Every command uses the active session when there is one, and otherwise builds one
with the settings of ``prodflow.session.build_session``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession, functions as F

from prodflow import session as S

log = logging.getLogger("prodflow")


def _spark() -> SparkSession:
    active = SparkSession.getActiveSession()
    return S.configure(active) if active is not None else S.build_session()


def _brand_report(args: argparse.Namespace) -> int:
    from prodflow.plans.reports import run_brand_report_job

    report = run_brand_report_job(_spark(), args.database, args.table, args.output_path, args.as_of, args.mode)
    log.info("brand report %s", "written" if report is not None else "skipped: no records")
    return 0


def _opsys_report(args: argparse.Namespace) -> int:
    from prodflow.plans.reports import run_opsys_report_job

    report = run_opsys_report_job(_spark(), args.database, args.table, args.output_path, args.mode)
    log.info("operating-system report %s", "written" if report is not None else "skipped: no records")
    return 0


def _crawl(args: argparse.Namespace) -> int:
    from prodflow.plans.catalog import infer_raw_table

    columns = infer_raw_table(_spark(), args.raw_path, args.database, args.table)
    log.info("raw table columns: %s", ", ".join(f"{r.column_name} {r.data_type}" for r in columns.collect()))
    return 0


def _publish(args: argparse.Namespace) -> int:
    from prodflow.plans.seeds import publish

    spark = _spark()
    files = spark.read.text(args.exports, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")
    )
    log.info("published %d messages", publish(files, args.stream_path).count())
    return 0


def _land(args: argparse.Namespace) -> int:
    from prodflow.sources.files import message_stream
    from prodflow.streaming.ingest import Landing, run_message_ingest

    spark = _spark()
    messages = message_stream(spark, args.stream_path, max_bytes_per_trigger=args.max_bytes_per_trigger).select(
        F.lit(None).cast("bigint").alias("seq_no"), F.col("key").alias("shard_key"), F.col("value").alias("payload")
    )
    query = run_message_ingest(messages, Landing(args.landing), args.trigger_seconds, args.available_now)
    query.awaitTermination()
    return 0


def _sql(args: argparse.Namespace) -> int:
    result = _spark().sql(args.query)
    if args.output_path:
        result.write.parquet(args.output_path)
    else:
        result.show(args.rows, truncate=False)
    return 0


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="prodflow", description="Product-record ingest and reports on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    for name, func in (("brand-report", _brand_report), ("opsys-report", _opsys_report)):
        c = sub.add_parser(name, help=f"{name.replace('-', ' ')} over the raw table, as Snappy Parquet")
        c.add_argument("--database", required=True)
        c.add_argument("--table", required=True)
        c.add_argument("--output_path", required=True)
        c.add_argument("--mode", default="append", choices=["append", "overwrite"])
        if name == "brand-report":
            c.add_argument("--as_of", default=None, help="report date (YYYY-MM-DD), default today in UTC")
        c.set_defaults(func=func)

    c = sub.add_parser("crawl", help="infer and register the raw table over landed JSON Lines")
    c.add_argument("--raw_path", required=True)
    c.add_argument("--database", required=True)
    c.add_argument("--table", default=None, help="default: the folder name")
    c.set_defaults(func=_crawl)

    c = sub.add_parser("publish", help="publish JSON array export files as keyed messages")
    c.add_argument("--exports", required=True)
    c.add_argument("--stream_path", required=True)
    c.set_defaults(func=_publish)

    c = sub.add_parser("land", help="validate, stamp and land published messages")
    c.add_argument("--stream_path", required=True)
    c.add_argument("--landing", required=True, help="folder for raw, errors, journal and checkpoint")
    c.add_argument("--trigger_seconds", type=int, default=60)
    c.add_argument("--max_bytes_per_trigger", type=int, default=4 << 30, help="input of one micro-batch, so that a backlog runs as several")
    c.add_argument("--available_now", action="store_true", help="process what is there and stop")
    c.set_defaults(func=_land)

    c = sub.add_parser("sql", help="run SQL over the cataloged tables and show the result")
    c.add_argument("--query", required=True)
    c.add_argument("--rows", type=int, default=50, help="rows to show")
    c.add_argument("--output_path", default=None, help="write the whole result there as Parquet instead")
    c.set_defaults(func=_sql)
    return p


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s - %(levelname)s - %(message)s")
    args = parser().parse_args(argv)
    return args.func(args)


if __name__ == "__main__":
    sys.exit(main())
