"""Run the reports and jobs for top-up logs."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from topupwatch.jobs import ingest, loading, quarantine, retention
from topupwatch.jobs.request_reports import run_request_reports
from topupwatch.models.outcomes import split_at_cutoff, train_failure_model
from topupwatch.operators.records import accepted_requests
from topupwatch.plans import (
    analysis,
    audits,
    batch_jobs,
    business,
    predictions,
    streams,
)
from topupwatch.session import build_session
from topupwatch.settings import Settings
from topupwatch.sinks import tables
from topupwatch.sinks.base import TableSpec
from topupwatch.sources.decoding import EXTRA_FIELDS, decode_log
from topupwatch.sources.files import read_lines, read_provinces
from topupwatch.sources.messages import MESSAGE_SCHEMA, parse_topics
from topupwatch.storage import Folder
from topupwatch.streaming import (
    alerts,
    attempts,
    closing,
    landing,
    leaderboards,
    scoring,
    sessions,
    totals,
)
from topupwatch.streaming.backlog import process_backlog
from topupwatch.streaming.monitor import backfill_monitor, start_monitor
from topupwatch.streaming.runtime import Run

STOP_FILE = "STOP"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("topupwatch").setLevel(logging.INFO)
    options.command(options)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`topupwatch.plans`, keyed by name."""
    return {
        name: query_fn
        for module in (business, analysis, audits, predictions, batch_jobs, streams)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


class StreamJobs:
    """Start streaming jobs from deployment settings. Tables that grow with log volume go in the work folder."""

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        options: argparse.Namespace,
        run: Run,
    ):
        self._spark = spark
        self._settings = settings
        self._options = options
        self._run = run
        self._reports = settings.report_store(spark)
        self._work = settings.work_store(spark)

    def monitor(self) -> StreamingQuery:
        """the overview, the three quality tables and the offset store, from one query"""
        return start_monitor(
            self._spark, self._settings.monitor(self._spark), self._run
        )

    def batch_leaders(self) -> StreamingQuery:
        """each batch's leading provinces, upserted into the leaderboard; instead of the monitor's"""
        inputs = self._messages(), self._provinces()
        return leaderboards.start_batch_leaders(
            *inputs, self._reports, self._run, dated=False
        )

    def failure_alerts(self) -> StreamingQuery:
        """alerts on a province's failure rate in sliding windows"""
        return alerts.start_failure_alerts(
            self._messages(), self._provinces(), self._reports, self._run
        )

    def province_updates(self) -> StreamingQuery:
        """a change log of the provinces' running totals"""
        return leaderboards.start_province_updates(
            self._messages(), self._provinces(), self._reports, self._run
        )

    def unique_recharges(self) -> StreamingQuery:
        """hourly totals without repeated notifications"""
        return totals.start_unique_recharges(self._messages(), self._reports, self._run)

    def order_estimates(self) -> StreamingQuery:
        """estimated distinct orders per day"""
        return totals.start_order_estimates(self._messages(), self._reports, self._run)

    def daily_requests(self) -> StreamingQuery:
        """requests per day and province, from the folder given with --logs"""
        lines_df = read_lines(self._spark, self._required("logs"), streaming=True)
        return totals.start_daily_requests(
            lines_df, self._provinces(), self._reports, self._run
        )

    def closed_hours(self) -> StreamingQuery:
        """final hourly figures, and the records that came too late"""
        return closing.start_closed_hours(self._messages(), self._work, self._run)

    def order_status(self) -> StreamingQuery:
        """every order's current status"""
        return attempts.start_order_status(self._messages(), self._work, self._run)

    def matched_attempts(self) -> StreamingQuery:
        """requests paired with their notifications"""
        return attempts.start_attempt_matching(self._messages(), self._work, self._run)

    def overdue_requests(self) -> StreamingQuery:
        """forwarded requests without a timely answer"""
        return attempts.start_overdue_requests(self._messages(), self._work, self._run)

    def client_sessions(self) -> StreamingQuery:
        """sessions of client addresses"""
        return sessions.start_client_sessions(self._messages(), self._work, self._run)

    def landing(self) -> StreamingQuery:
        """every raw message once, in <work_folder>/landed"""
        return landing.start_landing(
            self._messages(), self._settings.landing_folder(), self._run
        )

    def request_scores(self) -> StreamingQuery:
        """each request's risk of refusal by the --model, in <work_folder>/scores"""
        output_dir = f"{self._settings.work_folder}/scores"
        return scoring.start_request_scoring(
            self._messages(), self._required("model"), output_dir, self._run
        )

    def _messages(self) -> DataFrame:
        topics = self._settings.topics
        return self._settings.source().stream(
            self._spark, None if topics is None else parse_topics(topics)
        )

    def _provinces(self) -> DataFrame:
        return read_provinces(self._spark, self._settings.province_file)

    def _required(self, option_name: str) -> str:
        if not (value := getattr(self._options, option_name)):
            raise ValueError(f"{self._options.job} needs --{option_name}.")
        return value


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query_fn in sorted(get_named_queries().items()):
        print(f"{name:30}{query_fn.__doc__.splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    result_df = get_named_queries()[options.name](build_session(), options.folder)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=60)


def _stream(options: argparse.Namespace) -> None:
    settings = Settings.load(options.settings)
    spark = build_session()
    run = Run(
        settings.checkpoint(options.job),
        None if options.catch_up else settings.batch_seconds,
    )
    query = getattr(StreamJobs(spark, settings, options, run), options.job)()
    checkpoint_dir = Folder(spark, run.checkpoint)
    with _stop_on_signals(run):
        run.wait(query, should_stop=lambda: checkpoint_dir.has(STOP_FILE))


def _backlog(options: argparse.Namespace) -> None:
    settings = Settings.load(options.settings)
    spark = build_session()
    messages_df = spark.read.schema(MESSAGE_SCHEMA).parquet(
        options.messages, recursiveFileLookup=True
    )
    run = Run(settings.checkpoint(f"backlog-{options.name}"))
    with _stop_on_signals(run):
        rate_limit = settings.messages_per_second, settings.batch_seconds
        process_backlog(messages_df, settings.work_store(spark), run, *rate_limit)


@contextmanager
def _stop_on_signals(run: Run) -> Iterator[None]:
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: run.shutdown.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _request_reports(options: argparse.Namespace) -> None:
    settings = Settings.load(options.settings)
    spark = build_session()
    run_request_reports(
        spark,
        options.logs,
        settings.province_file,
        settings.report_store(spark),
        options.overwrite,
    )


def _replay_quarantine(options: argparse.Namespace) -> None:
    settings = Settings.load(options.settings)
    spark = build_session()
    quarantine.replay_quarantine(
        spark, settings.province_file, settings.report_store(spark)
    )


def _load(options: argparse.Namespace) -> None:
    settings = Settings.load(options.settings)
    spark = build_session()
    loading.load_delivery(
        spark, options.logs, settings.work_store(spark), options.load_no
    )


def _expire(options: argparse.Namespace) -> None:
    settings = Settings.load(options.settings)
    spark = build_session()
    landed_table = landing.get_landed_messages_table(spark, settings.landing_folder())
    retention.expire_messages(
        landed_table, settings.hash_store(spark), settings.group, options.days
    )


def _decode(options: argparse.Namespace) -> None:
    settings = Settings.load(options.settings)
    spark = build_session()
    ingest.write_typed_lines(
        _read_lines_with_ids(spark, options.logs),
        settings.work_store(spark),
        _get_load_name(options),
    )


def _screen(options: argparse.Namespace) -> None:
    settings = Settings.load(options.settings)
    spark = build_session()
    provinces_df = read_provinces(spark, settings.province_file)
    lines_df = _read_lines_with_ids(spark, options.logs)
    ingest.validate_and_route_lines(
        lines_df,
        provinces_df,
        settings.work_store(spark),
        options.strict,
        _get_load_name(options),
    )


def _backfill(options: argparse.Namespace) -> None:
    settings = Settings.load(options.settings)
    spark = build_session()
    backfill_monitor(
        settings.monitor(spark),
        _read_log(spark, options.logs),
        options.first_day,
        options.last_day,
    )


def _train(options: argparse.Namespace) -> None:
    spark = build_session()
    train_df, _ = split_at_cutoff(_read_log(spark, options.logs), options.before)
    train_failure_model(accepted_requests(train_df)).save(spark, options.model)


def _compact(options: argparse.Namespace) -> None:
    Settings.load(options.settings).work_store(build_session()).table(
        _get_large_table_specs()[options.table]
    ).compact()


def _superseded(options: argparse.Namespace) -> None:
    settings = Settings.load(options.settings)
    spark = build_session()
    landed_table = landing.get_landed_messages_table(spark, settings.landing_folder())
    for path in (
        settings.work_store(spark).superseded_paths() + landed_table.superseded_paths()
    ):
        print(path)


def _get_large_table_specs() -> dict[str, TableSpec]:
    return {
        spec.name: spec
        for spec in vars(tables).values()
        if isinstance(spec, TableSpec) and spec.bulky
    }


def _read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return decode_log(read_lines(spark, log_dir), "line_text", EXTRA_FIELDS)


def _read_lines_with_ids(spark: SparkSession, log_dir: str) -> DataFrame:
    return read_lines(spark, log_dir).withColumn(
        "line_id", monotonically_increasing_id()
    )


def _get_load_name(options: argparse.Namespace) -> str:
    return options.logs.rstrip("/")


def _day(text: str) -> str:
    return f"{datetime.fromisoformat(text):%Y%m%d}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topupwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, summary: str, *positionals: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.set_defaults(command=run)
        descriptions = {
            "settings": "a TOML settings file",
            "logs": "a folder of JSON-lines files",
        }
        for positional in positionals:
            subparser.add_argument(positional, help=descriptions[positional])
        return subparser

    add_command("list", _list_queries, "list the named queries")

    query_parser = add_command(
        "query", _query, "run a named query over a folder of captured tables"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="see the list command",
    )
    query_parser.add_argument("folder", help="the folder of captured tables")
    query_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    job_summaries = {
        name: method.__doc__
        for name, method in vars(StreamJobs).items()
        if not name.startswith("_")
    }
    stream_parser = add_command(
        "stream",
        _stream,
        f"run a streaming job until SIGTERM, Ctrl-C or a file {STOP_FILE} in its checkpoint folder",
        "settings",
        epilog="jobs:\n"
        + "\n".join(f"  {name:20}{summary}" for name, summary in job_summaries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    stream_parser.add_argument(
        "job", choices=list(job_summaries), metavar="job", help="one of the jobs below"
    )
    stream_parser.add_argument(
        "--catch-up", action="store_true", help="end when no input is left"
    )
    stream_parser.add_argument("--logs", help="the folder of log files to watch")
    stream_parser.add_argument("--model", help="a model saved by the train command")

    reports_parser = add_command(
        "request-reports",
        _request_reports,
        "write the three request reports",
        "settings",
        "logs",
    )
    reports_parser.add_argument(
        "--overwrite",
        action="store_true",
        help="replace the tables instead of appending",
    )

    add_command(
        "replay-quarantine",
        _replay_quarantine,
        "report the requests whose province is now known",
        "settings",
    )

    load_parser = add_command(
        "load",
        _load,
        "add delivered log files, replacing those of the same name",
        "settings",
        "logs",
    )
    load_parser.add_argument(
        "load_no", type=int, help="the number under which the ledger lists this load"
    )

    backlog_parser = add_command(
        "backlog",
        _backlog,
        "work off captured messages under each partition's rate limit",
        "settings",
    )
    backlog_parser.add_argument(
        "messages", help="a Parquet folder of captured messages"
    )
    backlog_parser.add_argument(
        "name", help="names the checkpoint; give it again to resume"
    )

    expire_parser = add_command(
        "expire",
        _expire,
        "fold old landed messages into totals and merge the rest",
        "settings",
    )
    expire_parser.add_argument(
        "--days",
        type=int,
        default=retention.RETENTION_DAYS,
        help="how long messages are kept",
    )

    add_command(
        "decode",
        _decode,
        "store a folder's log lines in the typed table",
        "settings",
        "logs",
    )

    screen_parser = add_command(
        "screen",
        _screen,
        "split log lines into clean and quarantined ones",
        "settings",
        "logs",
    )
    screen_parser.add_argument(
        "--strict", action="store_true", help="fail on the first rejected line"
    )

    backfill_parser = add_command(
        "backfill",
        _backfill,
        "recompute whole days in the stopped monitor's stores",
        "settings",
        "logs",
    )
    backfill_parser.add_argument("first_day", type=_day, help="YYYY-MM-DD")
    backfill_parser.add_argument("last_day", type=_day, help="YYYY-MM-DD")

    train_parser = add_command(
        "train", _train, "learn a request's risk of refusal and save the model", "logs"
    )
    train_parser.add_argument("model", help="a new folder for the model")
    train_parser.add_argument(
        "--before",
        type=datetime.fromisoformat,
        default=datetime.max,
        help="ignore later requests",
    )

    compact_parser = add_command(
        "compact",
        _compact,
        "merge the files of a large table whose job is stopped",
        "settings",
    )
    compact_parser.add_argument("table", choices=sorted(_get_large_table_specs()))

    add_command(
        "superseded",
        _superseded,
        "print the paths in the work folder that no table needs",
        "settings",
    )
    return parser
