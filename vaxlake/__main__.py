"""Command line for scheduled runs: ``python -m vaxlake ...`` or, on a cluster, ``spark-submit``.

    spark-submit --py-files vaxlake.zip vaxlake/__main__.py full-run --sources /data/src --lake /data/lake --since 2021-01-01 --until 2021-12-31
    spark-submit --py-files vaxlake.zip vaxlake/__main__.py routine --sources jdbc:oracle:thin:@//db/app --option user=reader --lake /data/lake --since 2021-01-01 --until 2021-12-31
    spark-submit --py-files vaxlake.zip vaxlake/__main__.py export --sources jdbc:postgresql://db/app --table dosis_covid --key id_vac_depu --order-by '{key} collate "C"' --lake /data/copies
    spark-submit --py-files vaxlake.zip vaxlake/__main__.py reload --lake /data/lake --table lk_vacunacion_covid --folder /data/snap
    spark-submit --py-files vaxlake.zip vaxlake/__main__.py star --sources /data/src --lake /data/star
    spark-submit --py-files vaxlake.zip vaxlake/__main__.py snapshot --sources /data/src --out /data/snap --batch-rows 500000
    spark-submit --py-files vaxlake.zip vaxlake/__main__.py compact --lake /data/lake --table lk_vacunacion_covid --files 64

The session's ``spark.checkpoint.dir`` must name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.operators.star import star_integrity
from vaxlake.plans import landing, star
from vaxlake.plans.export import FrameTable, export_table
from vaxlake.session import configure, new_run_dir
from vaxlake.sources.files import read_lookup_csv
from vaxlake.sources.jdbc import DatabaseTable, JdbcTables
from vaxlake.sources.lake import Lake, compact_table, reload_table, union_batches
from vaxlake.sources.schemas import HOMOLOGATION
from vaxlake.sources.tables import SourceTables

SOURCES = "folder of source tables (<name>.parquet), or the jdbc: address of a database that has them"


def _database_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                         help="setting of the database connection, such as user or driver; may be repeated")
    command.add_argument("--password-variable", default=None, help="environment variable that holds the password")
    command.add_argument("--parts", type=int, default=16, help="ranges that a large database table is read in at once")
    command.add_argument("--order-by", default="{key}", help="how the database orders a text {key} by code point")


def _connection(args: argparse.Namespace) -> dict[str, str]:
    options = dict(option.split("=", 1) for option in args.option)
    if args.password_variable:
        options["password"] = os.environ[args.password_variable]
    return options


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="vaxlake", description="Scheduled immunisation-data runs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-run", help="land a window, clean all landed doses, append to the curated table")
    full.add_argument("--sources", required=True, help=SOURCES)
    full.add_argument("--lookups", default=None, help="CSV with the columns catalogo, valor_original and "
                      "valor_homologado, in place of the source's homologation table")
    full.add_argument("--lookup", action="append", default=[], metavar="CATALOGUE=FILE",
                      help="CSV with valor_original and valor_homologado for one catalogue, such as etnia; may be repeated")
    _database_options(full)
    full.add_argument("--lake", required=True, help="lake root folder")
    full.add_argument("--since", default="1800-01-01")
    full.add_argument("--until", default="2022-01-01")
    full.add_argument("--profile", action="store_true", help="also profile the four subjects")
    full.add_argument("--run-date", default=None, help="run date of the profiles (default today)")
    routine = sub.add_parser("routine", help="land a window of routine records, their registry rows and the facilities")
    routine.add_argument("--sources", required=True, help=SOURCES)
    _database_options(routine)
    routine.add_argument("--lake", required=True, help="lake root folder")
    routine.add_argument("--since", required=True)
    routine.add_argument("--until", required=True)
    load = sub.add_parser("reload", help="empty a lake table and load it from a folder of Parquet files")
    load.add_argument("--lake", required=True)
    load.add_argument("--table", required=True)
    load.add_argument("--folder", required=True)
    st = sub.add_parser("star", help="build, write and check the star schema")
    st.add_argument("--sources", required=True)
    st.add_argument("--lake", required=True, help="folder that receives the eight star tables")
    snap = sub.add_parser("snapshot", help="dump the dose table in numbered batches")
    snap.add_argument("--sources", required=True)
    snap.add_argument("--out", required=True)
    snap.add_argument("--batch-rows", type=int, default=500_000)
    snap.add_argument("--until", default=None, help="optional cutoff on the date given")
    copy = sub.add_parser("export", help="copy a table into a lake, range by range; run it again to go on after a stop")
    copy.add_argument("--sources", required=True, help=SOURCES)
    _database_options(copy)
    copy.add_argument("--table", required=True)
    copy.add_argument("--key", required=True, help="text column to cut the table by, best its row id")
    copy.add_argument("--lake", required=True)
    comp = sub.add_parser("compact", help="rewrite a lake table's batches as fewer files")
    comp.add_argument("--lake", required=True)
    comp.add_argument("--table", required=True)
    comp.add_argument("--files", type=int, required=True)
    comp.add_argument("--cluster-by", default=None, help="column to sort by, such as the date that scans filter on")
    return p


def _sources(spark: SparkSession, args: argparse.Namespace) -> SourceTables | JdbcTables:
    if not args.sources.startswith("jdbc:"):
        return SourceTables(spark, args.sources)
    return JdbcTables(spark, args.sources, _connection(args), parts=args.parts, order_by=args.order_by)


def _lookups(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """The lookup files named on the command line as one table; None without any."""
    files = [read_lookup_csv(spark, args.lookups, HOMOLOGATION.names)] if args.lookups else []
    for catalogue, path in (lookup.split("=", 1) for lookup in args.lookup):
        rows = read_lookup_csv(spark, path, ["valor_original", "valor_homologado"])
        files.append(rows.select(F.lit(catalogue).alias("catalogo"), "*"))
    return union_batches(files) if files else None


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the process exit code."""
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"vaxlake-{args.command}").getOrCreate())
    if args.command == "full-run":
        run_date = dt.date.fromisoformat(args.run_date) if args.run_date else None
        curated = landing.full_run(spark, _sources(spark, args), Lake(spark, args.lake), args.since, args.until,
                                   profile=args.profile, run_date=run_date, lookups=_lookups(spark, args))
        print(f"curated rows: {curated.count()}")
    elif args.command == "routine":
        landing.ingest_routine(Lake(spark, args.lake), _sources(spark, args), args.since, args.until)
    elif args.command == "reload":
        reload_table(Lake(spark, args.lake), args.table, args.folder)
    elif args.command == "star":
        lake = Lake(spark, args.lake)
        star.create_star_schema(lake)
        written = star.write_star_schema(lake, star.build_star_tables(spark, args.sources, new_run_dir(spark, "star")))
        checks = star_integrity(written).where(F.col("violaciones") > 0).collect()
        for row in checks:
            print(f"{row.tabla} {row.regla}: {row.violaciones}")
        return 1 if checks else 0
    elif args.command == "snapshot":
        events = SourceTables(spark, args.sources).dosis_covid
        landing.snapshot(events, args.out, args.batch_rows, order_col=F.expr("try_cast(id_vac_depu as decimal(38,0))"),
                         date_col="fecha_aplicacion" if args.until else None, until=args.until)
    elif args.command == "export":
        if args.sources.startswith("jdbc:"):
            table = DatabaseTable(spark, args.sources, args.table, args.key, _connection(args), args.order_by.format(key=args.key))
        else:
            table = FrameTable(getattr(SourceTables(spark, args.sources), args.table), args.key)
        export_table(table, Lake(spark, args.lake), args.table, args.parts)
    elif args.command == "compact":
        compact_table(Lake(spark, args.lake), args.table, args.files, args.cluster_by)
    return 0


if __name__ == "__main__":
    sys.exit(main())
