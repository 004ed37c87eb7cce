"""Command line for ``spark-submit``: run the ETL jobs against tables on storage.

``$SUBMIT`` stands for ``--py-files silverline.zip silverline/__main__.py`` (or use
``python -m silverline`` with a local session).

    spark-submit $SUBMIT full        --raw RAW --warehouse WH [--cap N]
    spark-submit $SUBMIT incremental --raw RAW --warehouse WH [--cap N]
    spark-submit $SUBMIT load-csv    --csv FILES --raw-table RAW --file NAME [--skip N] [--limit N] [--append] [--lines FOLDER]
    spark-submit $SUBMIT stream      --landing DIR --warehouse WH --checkpoint DIR [--cap N]
    spark-submit $SUBMIT status      --warehouse WH [--id RUN_ID]
    spark-submit $SUBMIT history     --warehouse WH [--limit N]
    spark-submit $SUBMIT counts      --raw RAW --warehouse WH
    spark-submit $SUBMIT reset       --raw-table RAW --warehouse WH

``--raw`` is a Parquet path of raw events or, with ``--raw-is-table``, a raw
table written by ``load-csv``.  Each command prints one JSON line.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from silverline.operators.cleaning import DEFAULT_CAP
from silverline.plans import audit, loads, runs
from silverline.schema import as_raw
from silverline.session import pin_utc
from silverline.sources.csv import EventCsv
from silverline.sources.tables import raw_table
from silverline.streaming.incremental import run_incremental_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="silverline", description="Clickstream ETL on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("full", "incremental", "counts"):
        c = sub.add_parser(name)
        c.add_argument("--raw", required=True)
        c.add_argument("--raw-is-table", action="store_true")
        c.add_argument("--warehouse", required=True)
        c.add_argument("--cap", type=int, default=DEFAULT_CAP)
    c = sub.add_parser("load-csv")
    c.add_argument("--csv", required=True, nargs="+")
    c.add_argument("--raw-table", required=True)
    c.add_argument("--file", required=True)
    c.add_argument("--skip", type=int, default=0)
    c.add_argument("--lines", help="new folder that keeps the numbered lines for later slices of the same files")
    c.add_argument("--limit", type=int, default=None)
    c.add_argument("--append", action="store_true")
    c = sub.add_parser("stream")
    c.add_argument("--landing", required=True)
    c.add_argument("--warehouse", required=True)
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--cap", type=int, default=DEFAULT_CAP)
    c = sub.add_parser("status")
    c.add_argument("--warehouse", required=True)
    c.add_argument("--id", default=None)
    c = sub.add_parser("history")
    c.add_argument("--warehouse", required=True)
    c.add_argument("--limit", type=int, default=100)
    c = sub.add_parser("reset")
    c.add_argument("--raw-table", required=True)
    c.add_argument("--warehouse", required=True)
    return p


def _raw(spark: SparkSession, args) -> DataFrame:
    if args.raw_is_table:
        table = raw_table(spark, args.raw)
        if args.command == "full":
            table.ensure()
        return table.read()
    return as_raw(spark.read.parquet(args.raw))


def _rows(df: DataFrame) -> list[dict]:
    return [{k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in r.asDict().items()} for r in df.collect()]


def run(spark: SparkSession, argv: Sequence[str]) -> dict:
    """Run one command; returns what it prints."""
    args = _parser().parse_args(list(argv))
    pin_utc(spark)
    if args.command in ("full", "incremental"):
        wh = runs.Warehouse.at(spark, args.warehouse)
        job = runs.run_full_snapshot if args.command == "full" else runs.run_incremental
        m = job(spark, _raw(spark, args), wh, args.cap)
        return {k: v for k, v in _rows(m.to_frame(spark))[0].items()}
    if args.command == "counts":
        wh = runs.Warehouse.at(spark, args.warehouse)
        return _rows(audit.count_reconciliation(spark, _raw(spark, args), wh.silver))[0]
    if args.command == "load-csv":
        table = raw_table(spark, args.raw_table)
        csv = EventCsv.from_files(spark, args.csv, keep=args.lines)
        rows = loads.load_csv_slice(spark, table, csv, args.file, args.skip, args.limit, append=args.append)
        return {"file": args.file, "rows_loaded": rows, "append": args.append}
    if args.command == "stream":
        wh = runs.Warehouse.at(spark, args.warehouse)
        metrics = run_incremental_stream(spark, args.landing, wh, args.checkpoint, args.cap)
        return {"batches": [_rows(m.to_frame(spark))[0] for m in metrics]}
    if args.command == "status":
        wh = runs.Warehouse.at(spark, args.warehouse)
        if args.id:
            return {k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in wh.ledger.status_of(args.id).asDict().items()}
        return {"runs": _rows(wh.ledger.status())}
    if args.command == "history":
        wh = runs.Warehouse.at(spark, args.warehouse)
        return {"items": _rows(wh.ledger.history(args.limit))}
    if args.command == "reset":
        wh = runs.Warehouse.at(spark, args.warehouse)
        table = raw_table(spark, args.raw_table)
        loads.reset_state(table, wh.silver, wh.marks)
        return {"stores": _rows(loads.store_counts(spark, table, wh.silver, wh.marks))}
    raise ValueError(args.command)


def main(argv: Sequence[str] | None = None) -> None:
    import sys

    spark = SparkSession.builder.appName("silverline").getOrCreate()
    print(json.dumps(run(spark, sys.argv[1:] if argv is None else argv), default=str))


if __name__ == "__main__":
    main()
