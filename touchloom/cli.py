"""Refresh, merge, stream, check and report from the command line."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from touchloom.plans import (
    audits,
    campaigns,
    channels,
    estimates,
    learning,
    matching,
    reports,
)
from touchloom.plans.campaign_refresh import refresh_campaigns
from touchloom.plans.campaign_upsert import SignupCampaignTables
from touchloom.plans.channel_refresh import refresh_channels
from touchloom.session import build_session
from touchloom.sources.inputs import Inputs
from touchloom.sources.schemas import InputError
from touchloom.sources.tables import (
    DEFAULT_OPTIONS,
    ORC_CODECS,
    PublishError,
    WriteOptions,
    ensure_database,
    publish,
    make_row_loss_audit,
)
from touchloom.streaming import jobs
from touchloom.streaming.runner import StreamSettings

REFRESH_JOBS = {
    "campaigns": refresh_campaigns,
    "campaigns-by-name": partial(refresh_campaigns, by_name=True),
    "channels": refresh_channels,
}

STREAMING_JOBS = {
    "decoded-touches": jobs.log_decoded_touches,
    "order-campaigns": jobs.maintain_order_campaigns,
    "ad-rollup": jobs.maintain_ad_rollup,
    "signup-labels": jobs.maintain_signup_labels,
    "daily-conversions": jobs.maintain_daily_conversions,
}

REPORT_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (campaigns, channels, reports, audits, estimates, matching, learning)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "source" in inspect.signature(job).parameters
}

_MISSING_CATALOG_ENTRY_HINT = (
    "If an earlier run wrote that folder, the catalog has forgotten its table. "
    "To run a job repeatedly, use a persistent catalog: spark.sql.catalogImplementation=hive."
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a message and a non-zero status on an input or publish error."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("touchloom").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (InputError, PublishError) as error:
        raise SystemExit(str(error)) from error
    except PySparkException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        raise SystemExit(f"{error}\n{_MISSING_CATALOG_ENTRY_HINT}") from error


def _run_refresh(arguments: Namespace) -> None:
    options = WriteOptions(
        arguments.compression, arguments.merge_small_files, arguments.gather_statistics
    )
    audit = (
        None
        if arguments.max_shrink is None
        else make_row_loss_audit(arguments.max_shrink)
    )
    databases = (arguments.working_db, arguments.publishing_db)
    REFRESH_JOBS[arguments.job](
        _load_inputs(arguments),
        *databases,
        arguments.load_time,
        options=options,
        audit=audit,
    )


def _run_upsert(arguments: Namespace) -> None:
    batch_inputs = _load_inputs(arguments).loaded_between(
        arguments.loaded_from, arguments.loaded_before
    )
    SignupCampaignTables(batch_inputs.spark, arguments.database).merge(
        arguments.batch, batch_inputs
    )


def _run_stream(arguments: Namespace) -> None:
    inputs = _load_inputs(arguments)
    ensure_database(inputs.spark, arguments.target.rpartition(".")[0])
    settings = StreamSettings(
        arguments.checkpoint, arguments.interval, arguments.max_files_per_batch
    )
    STREAMING_JOBS[arguments.job](inputs, arguments.target, settings).awaitTermination()


def _run_report(arguments: Namespace) -> None:
    inputs = _load_inputs(arguments)
    report_df = REPORT_JOBS[arguments.job](inputs.spark, inputs)
    if arguments.target:
        ensure_database(inputs.spark, arguments.target.rpartition(".")[0])
        publish(report_df, arguments.target)
    else:
        report_df.show(arguments.rows, truncate=False)


def _list_reports(_arguments: Namespace) -> None:
    for name, job in REPORT_JOBS.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _load_inputs(arguments: Namespace) -> Inputs:
    spark = build_session()
    if arguments.input is None:
        return Inputs(spark, dict(arguments.table), arguments.format)
    return Inputs.in_folder(spark, arguments.input, arguments.format).replace(
        **dict(arguments.table)
    )


def _build_parser() -> ArgumentParser:
    input_parser = ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--input", metavar="FOLDER", help="folder with tables named like ads.parquet"
    )
    input_parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc"],
        help="format of input files",
    )
    input_parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_table_override,
        metavar="INPUT=LOCATION",
        help="read one input from a path or a catalog table instead; may be repeated",
    )
    parser = ArgumentParser(prog="touchloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], help_text: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[input_parser], help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command(
        "refresh",
        _run_refresh,
        "rebuild and publish the campaign tables or the channel dictionary",
    )
    refresh.add_argument("job", choices=REFRESH_JOBS)
    refresh.add_argument("--working-db", required=True)
    refresh.add_argument("--publishing-db", required=True)
    refresh.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="ISO time, UTC by default; else now",
    )
    refresh.add_argument(
        "--max-shrink",
        type=_parse_fraction,
        help="refuse a table that loses more of its rows than this",
    )
    refresh.add_argument(
        "--compression", default=DEFAULT_OPTIONS.compression, choices=ORC_CODECS
    )
    refresh.add_argument("--merge-small-files", action="store_true")
    refresh.add_argument("--gather-statistics", action="store_true")

    upsert = add_command(
        "upsert",
        _run_upsert,
        "merge one delivery into the rider and driver campaign tables",
    )
    upsert.add_argument("--database", required=True)
    upsert.add_argument(
        "--batch", type=int, required=True, help="number of the delivery, counting up"
    )
    upsert.add_argument("--loaded-from", type=datetime.fromisoformat)
    upsert.add_argument("--loaded-before", type=datetime.fromisoformat)

    stream = add_command(
        "stream", _run_stream, "keep a table current from arriving files"
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--target", type=_parse_table_name, required=True, metavar="DATABASE.TABLE"
    )
    stream.add_argument("--checkpoint", required=True, metavar="FOLDER")
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream.add_argument("--max-files-per-batch", type=int)

    report = add_command("report", _run_report, "show or publish one report or step")
    report.add_argument(
        "job", choices=REPORT_JOBS, metavar="NAME", help="see the list command"
    )
    report.add_argument(
        "--target",
        type=_parse_table_name,
        metavar="DATABASE.TABLE",
        help="publish instead of showing",
    )
    report.add_argument("--rows", type=int, default=20, help="how many rows to show")

    subparsers.add_parser("list", help="name and describe all reports").set_defaults(
        run=_list_reports
    )
    return parser


def _parse_table_override(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not location:
        raise ArgumentTypeError("expected INPUT=LOCATION")
    return name, location


def _parse_fraction(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise ArgumentTypeError("expected a fraction between 0 and 1")
    return float(text)


def _parse_table_name(text: str) -> str:
    if "." not in text:
        raise ArgumentTypeError("expected DATABASE.TABLE")
    return text
