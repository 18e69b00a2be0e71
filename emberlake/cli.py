"""Command-line interface: ``python -m emberlake [--lake <root>] <command>``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from emberlake.model import DATASET, SNAPSHOT
from emberlake.operators.quality import QualityError
from emberlake.plans import medallion, slowly_changing
from emberlake.plans.bronze import ingest
from emberlake.plans.corrections import publish_corrected_snapshot
from emberlake.plans.gate import PUBLISHED
from emberlake.plans.gold import backfill_gold, run_gold
from emberlake.plans.silver import (
    backfill_silver,
    publish_with_quarantine,
    quarantine_table_name,
    roll_back,
    run_silver,
)
from emberlake.queries import catalog, streams
from emberlake.session import get_session
from emberlake.sources.dates import NoSnapshotError, as_date
from emberlake.sources.lake import Lake
from emberlake.sources.storage import UnsupportedStorageError

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a snapshot is missing or fails validation."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.needs_lake and not args.lake:
        parser.error(f"{args.command} needs --lake")
    try:
        return args.run(args) or 0
    except (
        FileNotFoundError,
        NoSnapshotError,
        QualityError,
        UnsupportedStorageError,
    ) as error:
        print(error, file=sys.stderr)
        return 1


def _bronze(args: Arguments) -> None:
    """Download or copy source files unchanged into a Bronze snapshot."""
    print(
        f"Landed {ingest(_open_lake(args), args.source, args.dataset, args.snapshot_date, args.add).count()} file(s)"
    )


def _silver(args: Arguments) -> None:
    """Clean and validate a Bronze snapshot, and publish it as Silver."""
    lake = _open_lake(args)
    snapshot_date = run_silver(lake, args.snapshot_date, args.dataset)
    silver_df = lake.silver.read(args.dataset, snapshot_date)
    print(
        f"Published Silver for {snapshot_date}: {silver_df.count():,} rows, {len(silver_df.columns) - 1} columns"
    )


def _gold(args: Arguments) -> None:
    """Publish the star schema and aggregates of a Silver snapshot."""
    lake = _open_lake(args)
    silver_df = lake.spark.read.parquet(args.silver) if args.silver else None
    run_gold(lake, args.snapshot_date, silver_df, dataset=args.dataset)
    print(f"Published Gold for {args.snapshot_date}")


def _run(args: Arguments) -> int:
    """Process source files through the Bronze, Silver and Gold layers."""
    return _report_outcomes(
        medallion.run_files(_open_lake(args), args.source, args.snapshot_date)
    )


def _catch_up(args: Arguments) -> int:
    """Run the Silver and Gold jobs whose output is missing or out of date."""
    return _report_outcomes(medallion.catch_up(_open_lake(args)))


def _backfill_silver(args: Arguments) -> int:
    """Backfill Silver from a table of raw records, publishing each snapshot that passes validation."""
    lake = _open_lake(args)
    results = (
        backfill_silver(lake, lake.spark.read.parquet(args.records))
        .orderBy(SNAPSHOT)
        .collect()
    )
    for snapshot_date, outcome, rows_read in results:
        print(f"{snapshot_date} {outcome} ({rows_read:,} rows read)")
    return int(any(result.outcome != PUBLISHED for result in results))


def _quarantine(args: Arguments) -> None:
    """Publish the valid records from a raw table, and quarantine the rest with a rejection reason."""
    lake = _open_lake(args)
    publish_with_quarantine(lake, lake.spark.read.parquet(args.records))
    print(f"Published Silver; refused records are in {quarantine_table_name()}")


def _backfill_gold(args: Arguments) -> None:
    """Rebuild Gold for every Silver snapshot."""
    lake = _open_lake(args)
    backfill_gold(lake)
    print(f"Published Gold for {len(lake.silver.dates(DATASET))} snapshot(s)")


def _history(args: Arguments) -> None:
    """Update the stable-key dimension and the country and value history tables from Silver."""
    lake = _open_lake(args)
    silver_df = lake.silver.history(DATASET)
    slowly_changing.update_stable_dimension(lake, silver_df)
    slowly_changing.publish_country_history(lake, silver_df)
    slowly_changing.publish_value_history(lake, silver_df)
    print(f"Published the history up to {max(lake.silver.dates(DATASET))}")


def _correct(args: Arguments) -> None:
    """Apply corrections to the latest Silver snapshot, and publish the result under a new date."""
    lake = _open_lake(args)
    corrections = lake.spark.read.parquet(args.corrections)
    publish_corrected_snapshot(
        lake, lake.silver.read(DATASET), corrections, args.snapshot_date
    )
    print(f"Published Silver for {args.snapshot_date}")


def _roll_back(args: Arguments) -> None:
    """Replace a bad Silver snapshot with the rows of a good one."""
    roll_back(_open_lake(args), args.snapshot_date, args.to)
    print(f"Silver for {args.snapshot_date} now holds the rows of {args.to}")


def _stream(args: Arguments) -> None:
    """Run a streaming job on the data that has arrived since its last run in this lake."""
    lake = _open_lake(args)
    stream_dir = lake.root / f"streams/{args.name}"
    result = catalog.get_module_queries(streams)[args.name](
        lake.spark, args.data, stream_dir, args.files_per_batch
    )
    print(f"Caught up in {stream_dir}: {result.count():,} rows")


def _status(args: Arguments) -> None:
    """List the published Silver and Gold tables and their Parquet locations."""
    lake = _open_lake(args)
    for layer, store in {"silver": lake.silver, "gold": lake.gold}.items():
        view = store.view()
        for table in view.tables():
            for snapshot_date in view.dates(table):
                print(
                    layer,
                    table,
                    snapshot_date,
                    store.location(table, snapshot_date),
                    sep="\t",
                )


def _unreferenced(args: Arguments) -> None:
    """List directories of superseded or incomplete output, for a retention policy to expire."""
    lake = _open_lake(args)
    for layer in (lake.bronze, lake.silver, lake.gold):
        for directory in layer.unreferenced():
            print(directory)


def _queries(args: Arguments) -> None:
    """List the built-in jobs and reports."""
    lines = []
    for module in catalog.QUERY_MODULES:
        lines.append(_docstring_summary(module))
        lines += [
            f"  {name:<30}{_docstring_summary(query)}"
            for name, query in catalog.get_module_queries(module).items()
        ]
    sys.stdout.write("\n".join(lines) + "\n")


def _query(args: Arguments) -> None:
    """Run a built-in job or report on a directory of input tables."""
    result = catalog.all_queries()[args.name](get_session(args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _open_lake(args: Arguments) -> Lake:
    return Lake(get_session(args.master), args.lake)


def _docstring_summary(obj: object) -> str:
    return obj.__doc__.partition("\n")[0]


def _report_outcomes(outcomes: Sequence[medallion.SnapshotOutcome]) -> int:
    for snapshot_date, layer, failure in outcomes:
        print(
            f"{snapshot_date} stays in {layer}. {failure}"
            if failure
            else f"{snapshot_date} reached {layer}"
        )
    if not outcomes:
        print("Nothing to do")
    return int(any(outcome.failure for outcome in outcomes))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emberlake", description="Bronze, Silver and Gold snapshots of emissions."
    )
    parser.add_argument("--lake", help="path or URI of the lake's root folder")
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    subparsers = parser.add_subparsers(
        title="commands", dest="command", required=True, metavar="COMMAND"
    )

    def add_command(
        name: str, handler: Callable[[Arguments], int | None], needs_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, needs_lake=needs_lake)
        return subparser

    date_kwargs = {"type": as_date, "metavar": "YYYY-MM-DD"}
    bronze = add_command("bronze", _bronze)
    silver = add_command("silver", _silver)
    gold = add_command("gold", _gold)
    for ingest_parser in (bronze, add_command("run", _run)):
        ingest_parser.add_argument(
            "source", help="a CSV file, a folder of them, a pattern, or a web address"
        )
        ingest_parser.add_argument(
            "--snapshot-date", help="by default today", **date_kwargs
        )
    for layer_parser in (bronze, silver, gold):
        layer_parser.add_argument(
            "--dataset", default=DATASET, help="by default %(default)s"
        )
    bronze.add_argument(
        "--add", action="store_true", help="keep the snapshot's files of other names"
    )
    silver.add_argument(
        "--snapshot-date", help="by default the latest in Bronze", **date_kwargs
    )
    gold.add_argument("--snapshot-date", required=True, **date_kwargs)
    gold.add_argument(
        "--silver",
        help="a Parquet table of Silver snapshots to read instead of the lake's own",
    )

    add_command("catch-up", _catch_up)
    for records_parser in (
        add_command("backfill-silver", _backfill_silver),
        add_command("quarantine", _quarantine),
    ):
        records_parser.add_argument(
            "records",
            help="a Parquet file or folder of raw records with a snapshot_date",
        )
    add_command("backfill-gold", _backfill_gold)
    add_command("history", _history)
    correct = add_command("correct", _correct)
    correct.add_argument("corrections", help="a Parquet file or folder of corrections")
    correct.add_argument(
        "--snapshot-date",
        required=True,
        help="the date of the new snapshot",
        **date_kwargs,
    )
    rollback = add_command("roll-back", _roll_back)
    rollback.add_argument(
        "--snapshot-date", required=True, help="the bad snapshot", **date_kwargs
    )
    rollback.add_argument(
        "--to", required=True, help="the good snapshot", **date_kwargs
    )
    stream = add_command("stream", _stream)
    stream.add_argument(
        "name",
        choices=catalog.get_module_queries(streams),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        default=streams.FILES_PER_BATCH,
        help="by default %(default)s",
    )
    add_command("status", _status)
    add_command("unreferenced", _unreferenced)

    add_command("queries", _queries, needs_lake=False)
    query = add_command("query", _query, needs_lake=False)
    query.add_argument(
        "name",
        choices=catalog.all_queries(),
        metavar="NAME",
        help="as listed by the queries command",
    )
    query.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; otherwise a few rows are shown",
    )
    for job_parser in (stream, query):
        job_parser.add_argument(
            "--data",
            required=True,
            help="the folder with the input tables, as <name>.parquet",
        )
    return parser
