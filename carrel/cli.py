"""Command-line interface for running reports, SQL queries, batch jobs and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from carrel.adhoc import run_query
from carrel.codes import ItemStatus
from carrel.jobs.active_patrons import ActivePatronSketches
from carrel.jobs.bounces import merge_bounced_patrons
from carrel.jobs.checkout_counts import CheckoutCountStore
from carrel.jobs.contribution import export_network_catalogue
from carrel.jobs.exports import (
    TEST_MODE_ROWS,
    ExportError,
    ExportLayout,
    export_monthly,
    export_report,
    export_reports,
    export_semiannual,
)
from carrel.jobs.extract import extract_log, extract_table
from carrel.jobs.log_load import EventLogStore
from carrel.jobs.purge import purge_loan_history, summarize_purge
from carrel.operators.keys import Keys, read_keys
from carrel.periods import Period, to_datetime
from carrel.plans import get_scheduled_jobs
from carrel.plans.site import LOG_CONFIG_KEY
from carrel.registry import REPORTS, run_report
from carrel.session import build_session, setting
from carrel.sources.database import Database, TimeRange
from carrel.sources.folders import scratch_space
from carrel.sources.schemas import SCHEMAS
from carrel.sources.tables import Tables
from carrel.streaming import feeds
from carrel.streaming.runner import TriggerConfig

log = logging.getLogger("carrel")

_STREAMING_JOBS = {
    "checkout-items": feeds.feed_checkout_items,
    "daily-event-counts": feeds.feed_daily_event_counts,
    "hold-status": feeds.feed_hold_status,
    "overdue-notices": feeds.feed_overdue_notices,
}

_CommandHandler = Callable[[argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if an export failed, 2 for invalid input."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with scratch_space():
            arguments.run(arguments)
    except ExportError as error:
        log.error("%s", error)
        return 1
    except (ValueError, AnalysisException) as error:
        log.error("%s", error)
        return 2
    return 0


def _cmd_list(arguments: argparse.Namespace) -> None:
    """List the reports and their parameters (optional ones in brackets), or the scheduled jobs with --runs."""
    lines = []
    for name, func in sorted(
        (get_scheduled_jobs() if arguments.runs else REPORTS).items()
    ):
        declared_params = inspect.signature(func).parameters.values()
        keyword_params = [
            param for param in declared_params if param.kind is param.KEYWORD_ONLY
        ]
        usage = (
            param.name if param.default is param.empty else f"[{param.name}]"
            for param in keyword_params
        )
        lines += [
            " ".join([name, *usage]),
            f"    {inspect.getdoc(func).splitlines()[0]}",
        ]
    print("\n".join(lines))


def _cmd_report(arguments: argparse.Namespace) -> None:
    """Run a report with parameters. A list of keys can be passed as @FILE, with one key per line."""
    declared_params = inspect.signature(REPORTS[arguments.name]).parameters
    params = (
        {"as_of": datetime.now()}
        if "as_of" in declared_params and declared_params["as_of"].default is not None
        else {}
    )
    for name, value in arguments.parameters:
        is_key_file = (
            value.startswith("@")
            and name in declared_params
            and declared_params[name].annotation == Keys | None
        )
        params[name] = read_keys(_get_session(), value[1:]) if is_key_file else value
    _show_or_export(
        arguments, run_report(arguments.name, _load_tables(arguments), **params)
    )


def _cmd_sql(arguments: argparse.Namespace) -> None:
    """Run a Spark SQL query against the snapshot. NAME=VALUE binds the :NAME parameter marker."""
    _show_or_export(
        arguments,
        run_query(
            arguments.query, _load_tables(arguments), **dict(arguments.parameters)
        ),
    )


def _cmd_run(arguments: argparse.Namespace) -> None:
    """Run scheduled jobs with the parameters defined in carrel.plans. A failed job does not stop the others."""
    jobs = {}
    for name in arguments.names:
        job = get_scheduled_jobs()[name]
        as_of_kwargs = (
            {"as_of": arguments.as_of}
            if "as_of" in inspect.signature(job).parameters
            else {}
        )
        jobs[name] = partial(job, _get_session(), arguments.input, **as_of_kwargs)
    with setting(_get_session(), LOG_CONFIG_KEY, arguments.log):
        export_reports(
            _get_session(), jobs, arguments.output, **_get_export_options(arguments)
        )


def _cmd_monthly_export(arguments: argparse.Namespace) -> None:
    """Export the four monthly count reports as CSV."""
    export_monthly(
        _load_tables(arguments),
        arguments.output,
        as_of=arguments.as_of,
        exclude_branches=arguments.exclude_branches,
        **_get_export_options(arguments),
    )


def _cmd_semiannual_export(arguments: argparse.Namespace) -> None:
    """Export checkouts and ILL requests for the last complete half-year as CSV."""
    export_semiannual(
        _load_tables(arguments),
        arguments.output,
        as_of=arguments.as_of,
        **_get_export_options(arguments),
    )


def _cmd_extract(arguments: argparse.Namespace) -> None:
    """Extract tables from the database configured under spark.carrel.database into a snapshot folder."""
    spark = _get_session()
    database = Database.from_settings(spark.conf.getAll)
    for name in arguments.tables:
        extract_table(spark, database, name, arguments.output, slices=arguments.slices)


def _cmd_extract_log(arguments: argparse.Namespace) -> None:
    """Extract events in a time range from the database and add them to the event log store."""
    spark = _get_session()
    time_range = TimeRange(arguments.start, arguments.end, arguments.by)
    extract_log(
        spark,
        Database.from_settings(spark.conf.getAll),
        time_range,
        arguments.output,
        slices=arguments.slices,
    )


def _cmd_purge(arguments: argparse.Namespace) -> None:
    """Write the log details with patron ids removed from old events, plus a purge summary."""
    tables = _load_tables(arguments)
    purged = purge_loan_history(
        tables, arguments.output, as_of=arguments.as_of, keep_days=arguments.keep_days
    )
    export_report(summarize_purge(tables, purged), arguments.output, "purge_summary")


def _cmd_contribute(arguments: argparse.Namespace) -> None:
    """Export the titles and items contributed to the external lending network as JSON Lines."""
    filters = {
        "statuses": arguments.statuses,
        "exclude_material_types": arguments.exclude_material_types,
    }
    export_network_catalogue(_load_tables(arguments), arguments.output, **filters)


def _cmd_load_log(arguments: argparse.Namespace) -> None:
    """Validate a snapshot's new events and load them into the event log store, quarantining invalid ones."""
    log_store = EventLogStore(_get_session(), arguments.output)
    log_store.load(_load_tables(arguments))
    export_report(log_store.summary(), arguments.output, "transaction_log_summary")


def _cmd_bounces(arguments: argparse.Namespace) -> None:
    """Upsert patrons with bounced emails or phone calls into a stored record set."""
    members_df = merge_bounced_patrons(
        _load_tables(arguments), arguments.output, record_set=arguments.record_set
    )
    log.info("record set %d has %d members", arguments.record_set, members_df.count())


def _cmd_checkout_counts(arguments: argparse.Namespace) -> None:
    """Merge one load of event headers into the stored monthly checkout counts."""
    CheckoutCountStore(_get_session(), arguments.output).merge(
        arguments.load, _load_tables(arguments)["transaction_headers"]
    )


def _cmd_active_patrons(arguments: argparse.Namespace) -> None:
    """Update the stored HyperLogLog sketches and export the active patron estimates as CSV."""
    sketches = ActivePatronSketches(_get_session(), arguments.output)
    sketches.update(_load_tables(arguments), arguments.period)
    export_report(sketches.estimates(), arguments.output, "active_patrons")


def _cmd_feed(arguments: argparse.Namespace) -> None:
    """Run a streaming job that updates a stored table from new files, once or continuously."""
    _STREAMING_JOBS[arguments.name](
        _get_session(),
        arguments.input,
        arguments.output,
        TriggerConfig(arguments.every, arguments.max_files),
    )


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_tables(arguments: argparse.Namespace) -> Tables:
    tables = Tables.from_parquet(_get_session(), arguments.input)
    return (
        tables
        if arguments.log is None
        else EventLogStore(tables.spark, arguments.log).serve(tables)
    )


def _get_export_options(arguments: argparse.Namespace) -> dict:
    return {"headings": dict(arguments.heading), "test_mode": arguments.test_mode}


def _show_or_export(arguments: argparse.Namespace, df: DataFrame) -> None:
    df = ExportLayout(arguments.columns, dict(arguments.heading), arguments.order)(df)
    if arguments.output is None:
        df.show(TEST_MODE_ROWS)
    else:
        export_report(
            df, arguments.output, arguments.name, test_mode=arguments.test_mode
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_comma_list(text: str) -> list[str]:
    return text.split(",")


def _build_parser() -> argparse.ArgumentParser:
    make_parent_parser = partial(argparse.ArgumentParser, add_help=False)
    (
        input_opts,
        output_opts,
        display_opts,
        log_opts,
        export_opts,
        as_of_opts,
        slice_opts,
    ) = (make_parent_parser() for _ in range(7))
    input_opts.add_argument("--input", required=True, help="the snapshot folder")
    output_opts.add_argument(
        "--output", required=True, help="the folder to write within"
    )
    display_opts.add_argument(
        "--output",
        help="the folder to write CSV within; by default the first rows are shown",
    )
    display_opts.add_argument(
        "--columns",
        type=_parse_comma_list,
        default=(),
        help="the columns to keep, with commas",
    )
    display_opts.add_argument(
        "--order",
        type=_parse_comma_list,
        default=(),
        help="the columns to sort by; --order=-NAME descends",
    )
    export_opts.add_argument(
        "--heading",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="COLUMN=HEADING",
    )
    slice_opts.add_argument(
        "--slices", type=int, default=8, help="how many parallel reads per table"
    )
    log_opts.add_argument(
        "--log", help="the folder of a stored log, from which to read the log by month"
    )
    export_opts.add_argument(
        "--test-mode",
        action="store_true",
        help=f"write at most {TEST_MODE_ROWS} rows per report",
    )
    as_of_opts.add_argument(
        "--as-of",
        type=to_datetime,
        default=datetime.now(),
        help="the run time; by default now",
    )

    parser = argparse.ArgumentParser(prog="carrel", description=__doc__)
    parser.set_defaults(log=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: _CommandHandler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    list_parser = add_command("list", _cmd_list)
    list_parser.add_argument(
        "--runs", action="store_true", help="list the standing runs"
    )

    report_parser = add_command(
        "report", _cmd_report, input_opts, log_opts, display_opts, export_opts
    )
    report_parser.add_argument("name", choices=sorted(REPORTS), metavar="REPORT")
    report_parser.add_argument(
        "parameters", nargs="*", type=_parse_key_value, metavar="NAME=VALUE"
    )

    sql_parser = add_command(
        "sql", _cmd_sql, input_opts, log_opts, display_opts, export_opts
    )
    sql_parser.add_argument("query", metavar="QUERY")
    sql_parser.add_argument(
        "parameters", nargs="*", type=_parse_key_value, metavar="NAME=VALUE"
    )
    sql_parser.add_argument(
        "--name", default="query", help="what to call the written report"
    )

    run_parser = add_command(
        "run", _cmd_run, input_opts, log_opts, output_opts, as_of_opts, export_opts
    )
    run_parser.add_argument(
        "names", nargs="+", choices=sorted(get_scheduled_jobs()), metavar="RUN"
    )

    monthly_parser = add_command(
        "monthly-export",
        _cmd_monthly_export,
        input_opts,
        output_opts,
        as_of_opts,
        export_opts,
    )
    monthly_parser.add_argument(
        "--exclude-branches",
        nargs="+",
        type=int,
        default=(),
        help="left out of the shelf count",
    )

    add_command(
        "semiannual-export",
        _cmd_semiannual_export,
        input_opts,
        log_opts,
        output_opts,
        as_of_opts,
        export_opts,
    )

    extract_parser = add_command("extract", _cmd_extract, output_opts, slice_opts)
    extract_parser.add_argument(
        "tables", nargs="+", choices=list(SCHEMAS), metavar="TABLE"
    )

    extract_log_parser = add_command(
        "extract-log", _cmd_extract_log, output_opts, slice_opts
    )
    extract_log_parser.add_argument(
        "--start",
        type=to_datetime,
        help="by default the beginning, and events without that time",
    )
    extract_log_parser.add_argument(
        "--end", type=to_datetime, help="the first time to leave out; by default none"
    )
    extract_log_parser.add_argument(
        "--by",
        choices=["transaction_date", "tran_client_date"],
        default="transaction_date",
    )

    purge_parser = add_command("purge", _cmd_purge, input_opts, output_opts, as_of_opts)
    purge_parser.add_argument(
        "--keep-days", type=int, default=90, help="how long patron ids are kept"
    )

    contribute_parser = add_command(
        "contribute", _cmd_contribute, input_opts, output_opts
    )
    contribute_parser.add_argument(
        "--statuses", nargs="+", type=int, default=ItemStatus.CIRCULATING
    )
    contribute_parser.add_argument(
        "--exclude-material-types", nargs="+", type=int, default=()
    )

    add_command("load-log", _cmd_load_log, input_opts, output_opts)

    bounces_parser = add_command("bounces", _cmd_bounces, input_opts, output_opts)
    bounces_parser.add_argument(
        "--record-set", type=int, required=True, help="the id of the patron record set"
    )

    checkout_counts_parser = add_command(
        "checkout-counts", _cmd_checkout_counts, input_opts, output_opts
    )
    checkout_counts_parser.add_argument(
        "--load", required=True, help="the load's name; a name seen before is skipped"
    )

    active_patrons_parser = add_command(
        "active-patrons", _cmd_active_patrons, input_opts, log_opts, output_opts
    )
    active_patrons_parser.add_argument(
        "--period",
        type=Period.parse,
        help="START..END or a year; by default the whole log",
    )

    feed_parser = add_command("feed", _cmd_feed, input_opts, output_opts)
    feed_parser.add_argument("name", choices=list(_STREAMING_JOBS))
    feed_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    feed_parser.add_argument("--max-files", type=int, help="the most files per batch")
    return parser
