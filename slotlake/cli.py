"""Run the timetable jobs against a store."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.models import anomalies, forecast
from slotlake.operators import classes, flow, merge, outages
from slotlake.operators.bookings import CLASS_KEY
from slotlake.operators.captures import IMPORT_GIT_SHA
from slotlake.operators.counts import CountMeaning
from slotlake.operators.dashboard import Selection
from slotlake.plans import (
    capture,
    derived,
    ingest,
    maintenance,
    reporting,
    retraction,
    silver,
)
from slotlake.plans.reporting import Report
from slotlake.session import build_session
from slotlake.sites import BUILT_IN_SITES, STABLE_GRID
from slotlake.sources.capture_folder import read_capture_folder
from slotlake.sources.csv_export import export_classes
from slotlake.sources.filesystem import Folder
from slotlake.sources.folder import TableFolder
from slotlake.sources.store import Store
from slotlake.streaming.alerts import ALERTS, READINGS, start_alerts
from slotlake.streaming.batches import Published, stream_table
from slotlake.streaming.imports import start_import
from slotlake.streaming.silver import CAPTURE_DAYS, DAILY_LATEST, start_refresh
from slotlake.streaming.volume import CAPTURE_VOLUME, COUNTED_ITEMS, start_volume
from slotlake.tables import (
    BRONZE,
    PAGES,
    POLLS,
    RAW_ITEMS,
    REFRESH_LOG,
    RUNS,
    SILVER,
    Table,
)

TASKS = {"full": forecast.ENDS_FULL, "fill": forecast.FINAL_FILL}
REPORTS = (
    "status",
    "dashboard",
    "demand",
    "studios",
    "corrected",
    "velocity",
    "audit",
    "outages",
    "streams",
    "anomalies",
)
MAX_DISPLAY_ROWS = 50


def _read_parquet(store: Store, path: str, table: Table) -> DataFrame:
    return store.spark.read.schema(table.schema).parquet(path)


def _capture(store: Store, args: Namespace) -> Report:
    """Extract the classes of stored pages and append them to bronze."""
    pages = _read_parquet(store, args.pages, PAGES)
    return capture.capture_pages(
        store,
        pages,
        args.family,
        fallback=args.fallback,
        git_sha=args.git_sha,
        sites=args.sites,
    ).findings


def _save(store: Store, args: Namespace) -> None:
    """Append extracted items to bronze."""
    items = _read_parquet(store, args.items, RAW_ITEMS)
    ingest.save_items(
        store, items, fallback=args.fallback, git_sha=args.git_sha, sites=args.sites
    )


def _recover(store: Store, args: Namespace) -> None:
    """Append the items in a fallback folder to bronze."""
    ingest.load_fallback(store, args.folder, args.git_sha, args.sites)


def _import(store: Store, args: Namespace) -> Report:
    """Import a folder of saved JSON captures."""
    files = read_capture_folder(store.spark, args.folder)
    outcome = ingest.import_files(
        store, files, args.git_sha or IMPORT_GIT_SHA, args.sites
    )
    return {"invalid_files": outcome.invalid_files}


def _refresh(store: Store, args: Namespace) -> Report:
    """Merge new snapshots into silver."""
    outcome = silver.refresh(
        store, args.as_of, args.run_name, since=args.since, sites=args.sites
    )
    return {"changes": merge.count_changes_by_source(outcome.classes, args.as_of)}


def _catch_up(store: Store, args: Namespace) -> Report:
    """Merge the late imports that refreshes have skipped."""
    outcome = silver.catch_up(store, args.as_of, args.sites)
    return {"changes": merge.count_changes_by_source(outcome.classes, args.as_of)}


def _gold(store: Store, _args: Namespace) -> Report:
    """Bring the weekly figures and trends in line with silver."""
    derived.update_gold(store)
    return {"gold": store.read(derived.GOLD_METRICS)}


def _history(store: Store, args: Namespace) -> Report:
    """Store one row for each change of a class in bronze."""
    derived.build_history(store, args.sites)
    return {"history": store.read(derived.CLASS_HISTORY)}


def _migrate_ids(store: Store, args: Namespace) -> Report:
    """Give silver's rows repeatable ids, and merge the copies among them."""
    migrated = maintenance.migrate_class_ids(store, args.sites)
    return {"merged": migrated.where("merged_rows > 1").drop("raw_data")}


def _backfill(store: Store, args: Namespace) -> None:
    """Replay all of bronze into silver, chunk by chunk."""
    silver.backfill(store, args.as_of, timedelta(days=args.chunk_days), args.sites)


def _rebuild(store: Store, args: Namespace) -> None:
    """Replace silver with each class's newest observation."""
    silver.rebuild(store, args.as_of, args.sites)


def _purge(store: Store, args: Namespace) -> Report:
    """Delete the silver rows of demonstration runs."""
    return {"purged": maintenance.purge_runs(store, args.prefix)}


def _retract(store: Store, args: Namespace) -> Report:
    """Undo a faulty load: delete its runs and snapshots, and take back what they did to silver."""
    outcome = retraction.retract_runs(
        store, F.expr(args.condition), args.as_of, args.sites
    )
    changed = outcome.classes.where(F.col("action") != merge.UNCHANGED)
    return {"taken_back": changed.drop("raw_data")}


def _export(store: Store, args: Namespace) -> None:
    """Write silver as dated CSV files per source, and print their folder."""
    print(
        export_classes(store.read(SILVER), args.folder, args.date or args.as_of.date())
    )


def _flow(store: Store, args: Namespace) -> Report:
    """Count the places that were booked and given back on each day."""
    polls = (
        _read_parquet(store, args.polls, POLLS) if args.polls else store.read(BRONZE)
    )
    return {"booking_flow": flow.compute_daily_flow(polls)}


def _archive(store: Store, args: Namespace) -> Report:
    """Move old runs and their snapshots to another store."""
    archive = Store(store.spark, args.archive)
    maintenance.archive_runs(store, archive, args.before)
    return {"balance": maintenance.count_live_and_archived(store, archive)}


def _copy(store: Store, args: Namespace) -> Report:
    """Copy the four stored tables from a folder of Parquet files into the store."""
    maintenance.copy_tables(TableFolder(store.spark, args.folder), store, args.mode)
    return {"tables": maintenance.describe_tables(store)}


def _compact(store: Store, _args: Namespace) -> None:
    """Merge small appends, and list the folders that are no longer used."""
    maintenance.compact(
        store, DAILY_LATEST, CAPTURE_DAYS, READINGS, ALERTS, COUNTED_ITEMS
    )
    print(*store.unused_folders(), sep="\n")


def _report(store: Store, args: Namespace) -> Report:
    """Compute one of the standard reports."""
    tables = store.current()
    meaning = CountMeaning(args.counts_booked, args.counts_free)
    if args.name == "status":
        log = tables.read(REFRESH_LOG)
        return reporting.status_report(tables.read(SILVER), log, args.as_of, meaning)
    if args.name == "dashboard":
        selection = Selection.around(
            args.as_of.date(), args.start, args.end, args.source
        )
        return reporting.dashboard_report(tables.read(SILVER), selection, meaning)
    if args.name == "demand":
        return reporting.build_demand_report(
            tables.read(SILVER), args.as_of, args.location, meaning
        )
    if args.name == "studios":
        return reporting.build_studio_report(tables.read(BRONZE), meaning)
    if args.name == "corrected":
        bronze = tables.read(BRONZE)
        return reporting.build_corrected_report(
            bronze, tables.read(SILVER), args.as_of, meaning
        )
    if args.name == "outages":
        gaps = outages.find_delivery_gaps(
            tables.read(BRONZE), tables.read(RUNS), args.as_of
        )
        return {"outages": outages.add_affected_class_counts(gaps, tables.read(SILVER))}
    if args.name == "audit":
        return reporting.build_silver_audit_report(tables.read(SILVER))
    if args.name == "velocity":
        return reporting.build_booking_velocity_report(
            tables.read(BRONZE), args.sites, meaning
        )
    if args.name == "streams":
        return {
            "alerts": tables.read(ALERTS),
            "capture_volume": tables.read(CAPTURE_VOLUME),
        }
    return {
        "anomalies": anomalies.detect_anomalies(tables.read(BRONZE), sites=args.sites)
    }


def _study(store: Store, args: Namespace) -> Report:
    """Show each class's newest observation in a folder of saved captures, importing nothing."""
    return reporting.build_capture_file_report(
        read_capture_folder(store.spark, args.folder), args.sites
    )


def _search(store: Store, args: Namespace) -> Report:
    """Find recent and future classes by name, instructor or location."""
    shown = store.read(SILVER).drop("raw_data")
    return {"found": classes.search(shown, args.term, args.as_of, args.limit)}


def _upcoming(store: Store, args: Namespace) -> Report:
    """List the next classes that are not cancelled."""
    return {
        "upcoming": classes.get_upcoming_classes(
            store.read(SILVER), args.as_of, args.hours, args.limit
        )
    }


def _train(store: Store, args: Namespace) -> Report:
    """Fit and save a model, and test it on the classes from the cut-off on."""
    outcome = forecast.backtest(
        store.read(BRONZE), TASKS[args.task], args.cutoff, args.model
    )
    return {"errors": outcome.errors}


def _predict(store: Store, args: Namespace) -> Report:
    """Score the classes that lie ahead with a saved model."""
    task = TASKS[args.task]
    ahead = forecast.build_class_histories(
        store.read(BRONZE).where(F.col("start_ts") > args.as_of), task
    )
    scored = forecast.score(ahead, task, args.model)
    return {"predictions": scored.select(*CLASS_KEY, task.prediction)}


def _stream(store: Store, args: Namespace) -> None:
    """Process what arrives in a folder or in the store's bronze, remembering what is done."""
    options = {"store": store, "progress_folder": args.progress, "every": args.every}
    spark, folder = store.spark, args.folder
    if folder and f"{Folder(spark, folder).uri}/".startswith(
        f"{store.uri}/{BRONZE.name}/"
    ):
        raise SystemExit("Leave out the folder to follow what the store has published")
    if args.job in ("refresh", "alerts"):
        snapshots = (
            stream_table(spark, folder, BRONZE) if folder else Published(store, BRONZE)
        )
        start = (
            partial(start_refresh, sites=args.sites)
            if args.job == "refresh"
            else start_alerts
        )
        query = start(snapshots, **options)
    elif not folder:
        raise SystemExit(f"The {args.job} stream needs a folder to watch")
    elif args.job == "import":
        query = start_import(folder, sites=args.sites, **options)
    else:
        query = start_volume(stream_table(spark, folder, RAW_ITEMS), **options)
    query.awaitTermination()


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="slotlake", description=__doc__)
    parser.add_argument("--store", required=True, help="root folder of the tables")
    parser.add_argument(
        "--as-of", type=_instant, default=datetime.now(UTC), help="default: now"
    )
    parser.add_argument(
        "--out", help="write reports to this folder instead of showing them"
    )
    parser.add_argument("--git-sha", help="code version to record with new runs")
    parser.add_argument(
        "--stable-grid-key",
        dest="sites",
        action="store_const",
        const=BUILT_IN_SITES.register(STABLE_GRID),
        default=BUILT_IN_SITES,
        help="identify grid classes without their occupancy",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Store, Namespace], Report | None],
    ) -> Callable[..., object]:
        subparser = commands.add_parser(
            run.__name__[1:].replace("_", "-"), help=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    argument = command(_capture)
    argument("pages", help="Parquet table of stored pages")
    argument("--family", choices=capture.FAMILY_LAYOUTS)
    argument("--fallback", help="folder for JSON files, should the store fail")

    argument = command(_save)
    argument("items", help="Parquet table of raw items")
    argument("--fallback", help="folder for JSON files, should the store fail")

    command(_recover)("folder")
    command(_import)("folder")

    argument = command(_refresh)
    argument("--run-name")
    argument("--since", type=_instant, help="default: when the last refresh completed")

    command(_backfill)("--chunk-days", type=int, default=7)
    for without_options in (_catch_up, _rebuild, _gold, _history, _migrate_ids):
        command(without_options)
    command(_purge)("--prefix", default=maintenance.DEMO_RUN_PREFIX)

    command(_retract)(
        "condition", help="SQL that chooses runs, like \"git_sha = 'f3a9c1d'\""
    )
    command(_flow)(
        "polls", nargs="?", help="Parquet table of polled counters; default: bronze"
    )

    argument = command(_export)
    argument("folder")
    argument("--date", type=date.fromisoformat, help="default: that of --as-of")

    argument = command(_archive)
    argument("archive", help="root folder of the archive")
    argument("--before", type=_instant, required=True)

    argument = command(_copy)
    argument("folder")
    argument("--mode", choices=maintenance.WRITE_MODES, required=True)

    command(_compact)

    argument = command(_report)
    argument("name", choices=REPORTS)
    argument("--start", type=date.fromisoformat, help="first day of the dashboard")
    argument("--end", type=date.fromisoformat, help="last day of the dashboard")
    argument(
        "--source", action="append", help="source to show on the dashboard; repeatable"
    )
    argument("--location", help="part of the location to profile in the demand report")
    for places in ("booked", "free"):
        description = f"source whose first number counts {places} places; repeatable"
        argument(f"--counts-{places}", action="append", default=[], help=description)

    command(_study)("folder")

    argument = command(_search)
    argument("term")
    argument("--limit", type=int, default=50)

    argument = command(_upcoming)
    argument("--hours", type=int, default=24)
    argument("--limit", type=int, default=20)

    argument = command(_train)
    argument("task", choices=TASKS)
    argument("model", help="new folder to save the model in")
    argument("--cutoff", type=_instant, required=True)

    argument = command(_predict)
    argument("task", choices=TASKS)
    argument("model")

    argument = command(_stream)
    argument("job", choices=["import", "refresh", "alerts", "volume"])
    argument(
        "folder",
        nargs="?",
        help="without it, refresh and alerts follow the store's bronze",
    )
    argument(
        "--progress", required=True, help="shared folder for the stream's progress"
    )
    argument("--every", help="keep running at this interval, like '30 minutes'")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments`` name, by default those of the process."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("slotlake").setLevel(logging.INFO)
    report = args.run(Store(build_session(), args.store), args) or {}
    if args.out:
        reporting.write_report(report, args.out)
        return
    for name, table in report.items():
        print(
            f"{name} (a preview of up to {MAX_DISPLAY_ROWS} rows; --out writes everything)"
        )
        table.show(MAX_DISPLAY_ROWS, truncate=False)
