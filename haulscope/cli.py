"""The command line. Arguments can also be read from a file, one per line: ``@settings.txt``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from haulscope.catalog import JOBS
from haulscope.operators.gazetteer import DEFAULT_RADIUS_KM, Gazetteer
from haulscope.plans.refine import run_refine
from haulscope.plans.replay import run_replay
from haulscope.plans.report import run_report
from haulscope.plans.uploads import ingest_export, validate_upload
from haulscope.session import build_session
from haulscope.sources.batches import TARGET_FILE_BYTES
from haulscope.sources.csv_export import (
    read_export,
    read_export_inferred,
    read_export_lines,
    read_headers,
)
from haulscope.sources.tables import table_path
from haulscope.sources.topic import FolderTopic, KafkaTopic, Topic
from haulscope.streaming.compaction import compact_table
from haulscope.streaming.job import Feed

_LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Any failure ends the process with a non-zero status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format=_LOG_FORMAT)
    logging.getLogger("haulscope").setLevel(logging.INFO)
    options.action(options)


def _list(_: Namespace) -> None:
    """Name every job that `run` can start."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: Namespace) -> None:
    """Run a batch, stream or model job on a data folder."""
    job = JOBS[options.job]
    settings = dict(options.set)
    if options.out:
        settings["out_dir"] = options.out
    accepted = inspect.signature(job).parameters
    if "feed" in accepted:
        settings["feed"] = Feed(_topic(options), options.interval, options.run_seconds)
    if unknown := sorted(settings.keys() - accepted.keys()):
        raise SystemExit(f"{options.job} has no setting {', '.join(unknown)}")

    result = job(_create_session(options), options.data, **settings)
    if options.save:
        result.write.parquet(options.save)
        result = result.sparkSession.read.parquet(options.save)
    result.show(options.show, truncate=False)


def _refine(options: Namespace) -> None:
    """Turn CSV files into the tables asset_scores, top_delays and route_rankings."""
    spark = _create_session(options)
    gazetteer = Gazetteer(spark.read.parquet(options.places), options.radius_km)
    run_refine(
        spark, options.raw, gazetteer, options.out, read_headers(spark, options.raw)
    )


def _report(options: Namespace) -> None:
    """Print the first ten rows of each refined table, and store that text beside them."""
    print(run_report(_create_session(options), options.results).text)


def _ingest(options: Namespace) -> None:
    """Load CSV files into a typed Parquet table."""
    spark = _create_session(options)
    if options.infer_schema:
        rows = read_export_inferred(spark, options.raw)
    else:
        rows = read_export(spark, options.raw, read_headers(spark, options.raw))
    ingest_export(rows, options.out)


def _validate(options: Namespace) -> None:
    """Sort the lines of CSV files into good rows and a quarantine, and print the counts."""
    spark = _create_session(options)
    lines = read_export_lines(spark, options.raw)
    counts = validate_upload(lines, options.out, read_headers(spark, options.raw))
    counts.orderBy("file_name").show(options.show, truncate=False)


def _replay(options: Namespace) -> None:
    """Turn CSV files into messages in OUT/topic, and optionally send them on to Kafka."""
    spark = _create_session(options)
    lines = read_export_lines(spark, options.raw)
    messages = run_replay(lines, options.out, read_headers(spark, options.raw))
    if options.kafka:
        KafkaTopic(*options.kafka).send(messages)


def _compact(options: Namespace) -> None:
    """Merge the small files of a stream's table, and print the folders that should now go."""
    for folder in compact_table(
        _create_session(options), options.table, options.target_bytes
    ):
        print(folder)


def _create_session(options: Namespace) -> SparkSession:
    name = f"haulscope {getattr(options, 'job', options.command)}"
    return build_session(
        name, options.master, dict(pair.split("=", 1) for pair in options.conf)
    )


def _topic(options: Namespace) -> Topic:
    if options.kafka:
        return KafkaTopic(*options.kafka, options.starting_offsets, options.batch_limit)
    path = options.topic_folder or table_path(options.data, "telemetry_topic")
    return FolderTopic(path, options.batch_limit)


def _job_setting(text: str) -> tuple[str, int | datetime]:
    name, _, value = text.partition("=")
    if value.isdigit():
        return name, int(value)
    moment = datetime.now(UTC) if value == "now" else datetime.fromisoformat(value)
    return name, moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("haulscope", description=__doc__, fromfile_prefix_chars="@")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        action: Callable[[Namespace], None], reads_csv: bool = False
    ) -> ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        added.add_argument(
            "--master", help="the Spark master, if spark-submit does not give it"
        )
        added.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        if reads_csv:
            added.add_argument(
                "--raw", required=True, help="a CSV file, folder or pattern"
            )
            added.add_argument("--out", required=True, help="the folder to write to")
        return added

    command(_list)

    run = command(_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", default=".", help="the folder with the input tables")
    run.add_argument("--out", help="the job's own folder; a stream job resumes from it")
    run.add_argument(
        "--save", help="a new folder to store the returned rows in, as Parquet"
    )
    run.add_argument(
        "--set",
        type=_job_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job: a number, an ISO time (UTC unless it says) or 'now'",
    )
    run.add_argument("--topic-folder", help="read messages from this folder")
    run.add_argument(
        "--starting-offsets", default="latest", help="for Kafka, on the first start"
    )
    run.add_argument(
        "--batch-limit", type=int, help="files, or Kafka messages, per micro-batch"
    )
    run.add_argument(
        "--interval", help="keep running, with a micro-batch every '10 seconds', say"
    )
    run.add_argument(
        "--run-seconds", type=float, help="stop a running job after this long"
    )

    refine = command(_refine, reads_csv=True)
    refine.add_argument("--places", required=True, help="the gazetteer, as Parquet")
    refine.add_argument("--radius-km", type=float, default=DEFAULT_RADIUS_KM)

    command(_report).add_argument(
        "--results", required=True, help="the folder of `refine`"
    )

    compact = command(_compact)
    compact.add_argument(
        "--table", required=True, help="a table in a stream job's folder"
    )
    compact.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)

    ingest = command(_ingest, reads_csv=True)
    ingest.add_argument(
        "--infer-schema", action="store_true", help="keep all columns, guess types"
    )

    validate = command(_validate, reads_csv=True)
    replay = command(_replay, reads_csv=True)

    for shows_rows in (run, validate):
        shows_rows.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
    for uses_kafka in (run, replay):
        uses_kafka.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    return parser
