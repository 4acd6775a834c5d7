"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from tillcast.config import read_settings, read_sources
from tillcast.jobs.backfill import backfill_snapshots
from tillcast.jobs.load import control_totals, load_tables
from tillcast.jobs.maintenance import merge_corrections, roll_over
from tillcast.jobs.occupancy import OccupancyLog, append_text_logs, write_sheets
from tillcast.jobs.profile import BaselineProfile
from tillcast.jobs.pull import drift_report, pull_tables
from tillcast.jobs.refresh import Refresher, run_refresh
from tillcast.operators.report import PAGE_TEMPLATE
from tillcast.operators.snapshot import (
    current_state_snapshots,
    snapshots_at,
    snapshots_for_requests,
)
from tillcast.plans.catalogue import QUERIES
from tillcast.session import build_session
from tillcast.settings import DEFAULTS
from tillcast.sources.schemas import ID_AND_TIME_COLUMNS
from tillcast.sources.tables import DateRange, Tables
from tillcast.streaming.alerts import PaceAlertStream
from tillcast.streaming.corrections import CorrectionsStream
from tillcast.streaming.inbox import Inbox
from tillcast.streaming.kitchen import ItemRatesStream
from tillcast.streaming.occupancy import (
    OccupancyStream,
    OpenTabsStream,
    UntilCloseStream,
)
from tillcast.streaming.sales import PaidSalesStream
from tillcast.streaming.service import LiveService, wall_clock
from tillcast.streaming.snapshot import SnapshotStream
from tillcast.streaming.trend import TrendStream

STREAM_JOBS = {
    "snapshot": SnapshotStream,
    "trend": TrendStream,
    "occupancy": OccupancyStream,
    "until-close": UntilCloseStream,
    "open-tabs": OpenTabsStream,
    "paid-sales": PaidSalesStream,
    "corrections": CorrectionsStream,
    "pace-alerts": PaceAlertStream,
    "item-rates": ItemRatesStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the process exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    options.settings = (
        read_settings(options.settings_file) if options.settings_file else DEFAULTS
    )
    return options.run(options) or 0


def _open_tables(options: Namespace) -> Tables:
    optional_columns = (
        ID_AND_TIME_COLUMNS if getattr(options, "current_state", False) else None
    )
    return Tables(build_session(), options.input, optional=optional_columns)


def _local_now(options: Namespace) -> datetime:
    return datetime.now(options.time_zone).replace(tzinfo=None, microsecond=0)


def _resolve_refresh_time(options: Namespace) -> datetime:
    now = _local_now(options)
    as_of = options.at or options.settings.refreshes.due_at(now) or now
    if as_of > now:
        raise SystemExit(
            f"{as_of} is in the future: the clocks of --time-zone {options.time_zone} show {now}"
        )
    return as_of


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60, vertical=len(df.columns) > 12)


def _snapshot(options: Namespace) -> None:
    """Compute snapshots for all stores at one timestamp, or at the timestamps in the refresh_requests table."""
    tables = _open_tables(options)
    if options.current_state:
        _write_or_show(
            current_state_snapshots(
                tables, options.at or _local_now(options), options.settings
            ),
            options,
        )
    elif options.at:
        _write_or_show(
            snapshots_at(tables, tables.stores(), options.at, options.settings), options
        )
    else:
        _write_or_show(
            snapshots_for_requests(
                tables, tables["refresh_requests"], options.settings
            ),
            options,
        )


def _refresh(options: Namespace) -> int:
    """Log open tabs, compute trends and publish a page per store in refresh_requests (default: latest due time)."""
    as_of = _resolve_refresh_time(options)
    success = run_refresh(
        build_session(),
        as_of,
        options.input,
        options.output,
        options.template,
        options.settings,
    )
    return 0 if success else 1


def _rewind(options: Namespace) -> None:
    """Discard refreshes after a timestamp (default: now) so that earlier ones can be rerun."""
    Refresher(build_session(), options.output).rewind(options.at or _local_now(options))


def _serve(options: Namespace) -> int:
    """Refresh immediately, then every minute during service hours; with --sources, pull from the tills each time."""
    spark = build_session()
    as_of = _resolve_refresh_time(options)
    settings = (
        partial(read_settings, options.settings_file)
        if options.settings_file
        else DEFAULTS
    )
    service = LiveService(
        spark,
        options.input,
        options.output,
        options.template,
        settings,
        options.sources,
    )
    success = service.refresh(as_of)
    if not options.once:
        service.start(wall_clock(spark, options.time_zone.key)).awaitTermination()
    return 0 if success else 1


def _stream(options: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in an inbox folder."""
    static_tables = _open_tables(options)
    job_kwargs = {}
    if options.job in ("snapshot", "pace-alerts"):
        job_kwargs["clock"] = lambda: _local_now(options)
    if options.job == "snapshot":
        job_kwargs["refresher"] = Refresher(
            static_tables.spark, options.output, options.template, options.settings
        )
    if options.job == "item-rates" and options.max_late_hours is not None:
        job_kwargs["max_lateness"] = timedelta(hours=options.max_late_hours)
    job = STREAM_JOBS[options.job](
        static_tables, options.output, options.settings, **job_kwargs
    )
    trigger = {"availableNow": True} if options.once else {}
    job.start(
        Inbox(static_tables.spark, options.inbox).streams(job.inputs), **trigger
    ).awaitTermination()
    if isinstance(job, PaceAlertStream):
        job.close_day(_local_now(options))


def _backfill(options: Namespace) -> None:
    """Write the snapshot of every past refresh to a table partitioned by day."""
    dates = options.dates and DateRange(*options.dates)
    backfill_snapshots(_open_tables(options), options.output, dates, options.settings)


def _log_tabs(options: Namespace) -> None:
    """Rebuild past days of an occupancy log from the tabs' opening and closing times."""
    tables = _open_tables(options)
    dates = options.dates and DateRange(*options.dates)
    OccupancyLog(tables.spark, options.output).log_tabs(tables, dates, options.settings)


def _pull(options: Namespace) -> int:
    """Sync all days of a folder of tables with the till databases or exports listed in a TOML file."""
    spark = build_session()
    unreachable = pull_tables(
        spark, options.sources, options.output, _local_now(options)
    )
    if options.report:
        drift_report(spark, options.output).write.parquet(options.report)
    return 1 if unreachable else 0


def _load(options: Namespace) -> None:
    """Validate table schemas, write the tables partitioned by day, and show their row counts."""
    source = _open_tables(options)
    load_tables(source, options.output)
    control_totals(source.spark, options.output).groupBy("table_name").sum(
        "row_count", "undated_rows"
    ).show()


def _merge_corrections(options: Namespace) -> None:
    """Write items, discounts and headers with the change feed applied."""
    merge_corrections(_open_tables(options), options.output)


def _roll_over(options: Namespace) -> None:
    """Write operations, sales and payments with completed days merged into the archive."""
    roll_over(_open_tables(options), options.output, options.today)


def _update_profile(options: Namespace) -> None:
    """Add completed days to the stored table of per-minute baselines."""
    tables = _open_tables(options)
    BaselineProfile(tables.spark, options.output, options.settings).add_days(
        tables, options.today
    )


def _export_sheets(options: Namespace) -> None:
    """Export an occupancy log as one minute-by-day sheet per store."""
    write_sheets(OccupancyLog(build_session(), options.log).read(), options.output)


def _export_text(options: Namespace) -> None:
    """Append one day of an occupancy log to tab-separated text logs."""
    append_text_logs(
        OccupancyLog(build_session(), options.log).read([options.day]), options.output
    )


def _query(options: Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(QUERIES[options.name](build_session(), options.input), options)


def _list(options: Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:26}{inspect.getdoc(query)}")


def _build_parser() -> ArgumentParser:
    date_spec = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    arg_specs = {
        "input": {
            "type": lambda text: text.split(","),
            "help": "a folder of tables, or several joined by commas",
        },
        "sources": {
            "type": read_sources,
            "help": "a TOML file that lists till databases or exports",
        },
        "log": {"help": "the folder of an occupancy log"},
        "output": {"help": "the folder to write to"},
        "--output": {
            "help": "write Parquet to this new folder instead of showing the first rows"
        },
        "name": {
            "choices": QUERIES,
            "metavar": "name",
            "help": "see the command 'list'",
        },
        "job": {"choices": STREAM_JOBS},
        "inbox": {"help": "the folder in which the streamed tables gain files"},
        "--at": {
            "type": datetime.fromisoformat,
            "help": "the stores' wall-clock time, as YYYY-MM-DDTHH:MM:SS",
        },
        "today": {**date_spec, "help": "the first day that isn't finished"},
        "day": date_spec,
        "--dates": {
            **date_spec,
            "nargs": 2,
            "help": "only the dates from the first through the second",
        },
        "--settings": {
            "dest": "settings_file",
            "metavar": "FILE",
            "help": "a TOML file of business parameters",
        },
        "--template": {
            "default": PAGE_TEMPLATE,
            "help": "an HTML file with @measure tokens",
        },
        "--time-zone": {
            "type": ZoneInfo,
            "default": "UTC",
            "help": "the zone of the stores' clocks (default: UTC)",
        },
        "--sources": {
            "type": read_sources,
            "default": (),
            "help": "a TOML file of tills to pull from first",
        },
        "--report": {
            "help": "write the store-days that had drifted as Parquet to this new folder"
        },
        "--current-state": {
            "action": "store_true",
            "help": "the tills have no row ids and no item, sale or tab times",
        },
        "--max-late-hours": {
            "type": float,
            "help": "item-rates: drop later lines, to bound the state",
        },
        "--once": {
            "action": "store_true",
            "help": "stop after the rows that are there now",
        },
    }
    commands: dict[Callable[[Namespace], int | None], str] = {
        _snapshot: "input --at --current-state --time-zone --output --settings",
        _refresh: "input output --at --time-zone --template --settings",
        _rewind: "output --at --time-zone",
        _serve: "input output --sources --once --at --time-zone --template --settings",
        _stream: "job input inbox output --once --max-late-hours --time-zone --template --settings",
        _backfill: "input output --dates --settings",
        _log_tabs: "input output --dates --settings",
        _pull: "sources output --report --time-zone",
        _load: "input output --current-state",
        _merge_corrections: "input output",
        _roll_over: "input output today",
        _update_profile: "input output today --settings",
        _export_sheets: "log output",
        _export_text: "log output day",
        _query: "name input --output",
        _list: "",
    }
    parser = ArgumentParser(
        prog="tillcast", description="Intraday point-of-sale analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in commands.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, settings_file=None)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
