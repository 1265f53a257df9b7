"""Command line, e.g. for ``spark-submit``::

    python -m citeloom closure PATH [--format tagged|json|parquet] [--id-type string|int|uuid] [--output FOLDER]
    python -m citeloom load PATH TABLE [--format tagged|json]
    python -m citeloom report PATH [--format tagged|json|parquet] [--id-type string|int|uuid] [--output FOLDER]

``closure`` prints ``(closed,total)`` of the records under PATH; ``load`` puts the
latest record of every id into the keyed table at TABLE.  ``report`` keeps the latest
record of every id in a table of its own and prints closed against listed citations.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from citeloom.plans import by_source, dumps
from citeloom.session import scratch_path


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="citeloom", description="Citation-graph jobs over files.")
    commands = parser.add_subparsers(dest="command", required=True)
    closure = commands.add_parser("closure", help="count closed and distinct citations")
    closure.add_argument("path")
    closure.add_argument("--format", default="tagged", choices=["tagged", "json", "parquet"])
    closure.add_argument("--id-type", default="string", choices=["string", "int", "uuid"])
    closure.add_argument("--strict", action="store_true", help="fail on the first invalid record")
    closure.add_argument("--output", help="new folder for the result line")
    load = commands.add_parser("load", help="load records into the keyed table")
    load.add_argument("path")
    load.add_argument("table")
    load.add_argument("--format", default="tagged", choices=["tagged", "json"])
    report = commands.add_parser("report", help="load records and count closed against listed citations")
    report.add_argument("path")
    report.add_argument("--format", default="tagged", choices=["tagged", "json", "parquet"])
    report.add_argument("--id-type", default="string", choices=["string", "int", "uuid"])
    report.add_argument("--output", help="folder for the paper table and the result line")
    chosen = parser.parse_args(arguments)

    spark = SparkSession.builder.appName(f"citeloom {chosen.command}").getOrCreate()
    if chosen.command == "closure":
        row = dumps.closure_from_files(spark, chosen.path, chosen.format, chosen.id_type, chosen.output, chosen.strict).first()
        print(f"({row['closed']},{row['total']})")
    elif chosen.command == "report":
        source = by_source.Source("papers", chosen.path, chosen.format, chosen.id_type)
        row = by_source.closure_by_source(spark, [source], chosen.output or scratch_path(spark, "report")).first()
        print(f"Count: {row['closed']}, Total: {row['listed']}")
    else:
        job = dumps.load_tagged_dump if chosen.format == "tagged" else dumps.load_json_dump
        print(f"{job(spark, chosen.path, chosen.table).count()} records")


if __name__ == "__main__":
    main()
