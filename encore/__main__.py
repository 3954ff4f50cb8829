"""Command line for the warehouse.

    python -m encore reset --warehouse <folder>
    python -m encore load --logs <prefix> --songs <prefix> --paths <jsonpaths file> \\
        --warehouse <folder> [--max-errors N]
    python -m encore refresh (the options of load)

``reset`` drops and recreates every table empty.  ``load`` stages the
activity-log files (through the JSON path list), then the song files, into
the existing warehouse and builds the star; run twice without a reset it
appends to staging and then stops because event_times exists.  ``refresh``
does both in one repeatable call.  Each prints table, status and row count.
Without ``--max-errors`` bad inputs are quarantined; ``--max-errors 0`` fails
on the first bad input instead.
"""

from __future__ import annotations

import argparse
import sys

from encore import loading
from encore.session import build_session
from encore.sources import files, raw_json
from encore.sources.tables import Warehouse


def _inputs(spark, args):
    lines = files.event_lines_from_folder(spark, args.logs)
    songs = files.song_files_from_folder(spark, args.songs).select("path", "body")
    return lines, raw_json.read_path_file(spark, args.paths), songs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m encore")
    commands = parser.add_subparsers(dest="command", required=True)
    reset = commands.add_parser("reset", help="drop and recreate every table empty")
    reset.add_argument("--warehouse", required=True, help="warehouse folder")
    reset.add_argument("--master", default=None, help="Spark master, if not set elsewhere")
    for name, text in (("load", "stage raw inputs into the warehouse and build the star"),
                       ("refresh", "reset, stage and build in one repeatable call")):
        command = commands.add_parser(name, help=text)
        command.add_argument("--logs", required=True, help="folder of activity-log JSON files")
        command.add_argument("--songs", required=True, help="folder of song JSON files")
        command.add_argument("--paths", required=True, help="jsonpaths file for the log columns")
        command.add_argument("--warehouse", required=True, help="warehouse folder")
        command.add_argument("--max-errors", type=int, default=None,
                             help="bad inputs tolerated per load (default: any, quarantined)")
        command.add_argument("--master", default=None, help="Spark master, if not set elsewhere")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"encore-{args.command}")
    if args.command == "reset":
        warehouse = Warehouse(spark, args.warehouse)
        loading.reset_warehouse(warehouse)
        report = [(row["table_name"], "ok", row["row_count"])
                  for row in loading.table_counts(warehouse, [
                      name for name in loading.schemas_in_reset()]).collect()]
    elif args.command == "load":
        warehouse = Warehouse.open(spark, args.warehouse)
        lines, json_paths, songs = _inputs(spark, args)
        loading.stage_sources(warehouse, lines, json_paths, songs, args.max_errors)
        loading.build_star(warehouse)
        report = [(row["table_name"], "ok", row["row_count"])
                  for row in loading.table_counts(warehouse).collect()]
    else:
        warehouse = Warehouse(spark, args.warehouse)
        lines, json_paths, songs = _inputs(spark, args)
        report = loading.full_refresh(warehouse, lines, json_paths, songs, args.max_errors)
    for name, status, rows in report:
        print(f"{name}\t{status}\t{rows}")
    print(f"warehouse generation: {warehouse.root}/{warehouse.generation}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
