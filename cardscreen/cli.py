"""The command line: one subcommand per job."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardscreen import schemas
from cardscreen.config import Rules
from cardscreen.learning import classifier
from cardscreen.plans import end_to_end, imports, ledger, profiles, summaries, upkeep
from cardscreen.plans import replay as replays
from cardscreen.plans import screening as batches
from cardscreen.plans.reports import REPORTS, run_report
from cardscreen.queries.registry import all_queries
from cardscreen.session import build_session
from cardscreen.sources.delimited import read_delimited, read_numbered_lines
from cardscreen.sources.jdbc import DatabaseTable
from cardscreen.sources.topic import FolderTopic, KafkaTopic
from cardscreen.storage.warehouse import Warehouse
from cardscreen.streaming import activity, adaptive, feed, screening
from cardscreen.streaming.consumer import Consumer

Options = argparse.Namespace

MONITORS = {
    job.__name__: job
    for job in [
        activity.card_sessions,
        activity.card_testing_alerts,
        activity.velocity_alerts,
        adaptive.adaptive_screening,
        feed.feed_health,
        feed.first_arrivals,
        feed.heavy_hitters,
        feed.quarantine_messages,
    ]
}


def _build_rules(options: Options) -> Rules:
    return Rules(
        **{field.name: getattr(options, field.name) for field in fields(Rules)}
    )


def _build_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _build_snapshot(
    spark: SparkSession, options: Options, layout: StructType
) -> imports.Snapshot:
    if options.csv:
        return read_delimited(spark, options.csv, layout, options.escaped)
    if options.parquet:
        return spark.read.parquet(options.parquet)
    login = {"user": options.user} if options.user else {}
    if options.password_variable:
        login["password"] = os.environ[options.password_variable]
    return DatabaseTable(
        options.jdbc, options.table, options.split_by, options.connections, login
    )


def _build_consumer(spark: SparkSession, options: Options) -> Consumer:
    if options.kafka:
        extra = dict(option.split("=", 1) for option in options.kafka_option)
        topic = KafkaTopic(spark, options.kafka, options.topic, extra)
    else:
        topic = FolderTopic(spark, options.topic)
    warehouse = _build_warehouse(spark, options)
    return Consumer(
        topic, warehouse, options.consumer, options.live, options.state_partitions
    )


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=False)


def import_members(spark: SparkSession, options: Options) -> None:
    """Replace the card holders with a full snapshot."""
    source = _build_snapshot(spark, options, schemas.MEMBERS_SCHEMA)
    imports.import_members(source, _build_warehouse(spark, options), options.export_to)


def import_scores(spark: SparkSession, options: Options) -> None:
    """Replace the credit scores with a full snapshot."""
    source = _build_snapshot(spark, options, schemas.SCORES_SCHEMA)
    imports.import_scores(source, _build_warehouse(spark, options), options.export_to)


def load_export(spark: SparkSession, options: Options) -> None:
    """Restore the card holders and credit scores from the export of earlier imports."""
    imports.load_export(options.folder, _build_warehouse(spark, options))


def load_postcodes(spark: SparkSession, options: Options) -> None:
    """Replace the postcode coordinates with those of a CSV file."""
    imports.load_postcodes(
        read_numbered_lines(spark, options.files), _build_warehouse(spark, options)
    )


def load_history(spark: SparkSession, options: Options) -> None:
    """Upsert history CSV files into the ledger; later lines and later file names win."""
    warehouse = _build_warehouse(spark, options)
    staged = ledger.stage_history_files(
        read_numbered_lines(spark, options.files), warehouse
    )
    ledger.load_history(staged, warehouse)


def refresh_profiles(spark: SparkSession, options: Options) -> None:
    """Build the card profiles and merge them into the stored ones. Screening may keep running."""
    profiles.refresh_profiles(_build_warehouse(spark, options), _build_rules(options))


def publish(spark: SparkSession, options: Options) -> None:
    """Append a Parquet table of messages to a topic folder."""
    FolderTopic(spark, options.topic).publish(spark.read.parquet(options.messages))


def screen(spark: SparkSession, options: Options) -> None:
    """Screen the messages of a topic into the ledger and the profiles."""
    totals = [summaries.total_hourly_verdicts] if options.total_verdicts else []
    screening.start_screening(
        _build_consumer(spark, options), _build_rules(options), totals
    ).awaitTermination()


def total_verdicts(spark: SparkSession, options: Options) -> None:
    """Bring the hourly totals of the stored verdicts up to date."""
    _write_or_show(
        summaries.total_hourly_verdicts(_build_warehouse(spark, options)), options
    )


def monitor(spark: SparkSession, options: Options) -> None:
    """Run a monitoring stream over a topic."""
    start = MONITORS[options.name]
    rules = (
        {"rules": _build_rules(options)}
        if "rules" in inspect.signature(start).parameters
        else {}
    )
    _write_or_show(
        start(_build_consumer(spark, options), **rules).final_result(), options
    )


def replay(spark: SparkSession, options: Options) -> None:
    """Screen a Parquet table of messages again, from the tables as an earlier batch found them."""
    warehouse = _build_warehouse(spark, options)
    warehouse.require_screening_tables()
    tables = spark.read.parquet(options.files), *warehouse.screening_tables_before(
        options.batch
    )
    _write_or_show(
        replays.score_messages(*tables, warehouse, _build_rules(options)), options
    )


def backfill(spark: SparkSession, options: Options) -> None:
    """Screen a Parquet table of messages into the ledger and the profiles, once per name."""
    messages = spark.read.parquet(options.files)
    batches.backfill(
        messages, _build_warehouse(spark, options), options.name, _build_rules(options)
    )


def train(spark: SparkSession, options: Options) -> None:
    """Train and save the fraud classifier, and show its quality on the held-out payments."""
    warehouse = _build_warehouse(spark, options)
    tables = (
        warehouse.whole_ledger(),
        warehouse.scores.read(),
        warehouse.postcodes.read(),
    )
    examples = classifier.labelled_examples(*tables)
    classifier.train_and_evaluate(examples, options.held_out_from, warehouse)
    spark.table(f"{warehouse.database}.{classifier.QUALITY_TABLE}").show()


def compact(spark: SparkSession, options: Options) -> None:
    """Fold the screened batches into the ledger and profile tables."""
    upkeep.compact(_build_warehouse(spark, options))


def archive(spark: SparkSession, options: Options) -> None:
    """Move old ledger rows that no limit depends on into the archive."""
    upkeep.archive_ledger(
        _build_warehouse(spark, options), options.before, _build_rules(options)
    )


def summarise(spark: SparkSession, options: Options) -> None:
    """Publish each card's monthly totals."""
    warehouse = _build_warehouse(spark, options)
    summaries.publish_monthly_summary(
        warehouse.whole_ledger(), warehouse, options.since
    )


def superseded(spark: SparkSession, options: Options) -> None:
    """List the folders that newer table versions have replaced."""
    for path in upkeep.list_superseded_folders(_build_warehouse(spark, options)):
        print(path)


def sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL query on the stored tables and the views of their current rows."""
    warehouse = _build_warehouse(spark, options)
    warehouse.declare()
    spark.catalog.setCurrentDatabase(warehouse.database)
    _write_or_show(spark.sql(options.statement), options)


def report(spark: SparkSession, options: Options) -> None:
    """Run an analysis on the stored tables."""
    _write_or_show(
        run_report(
            options.name, _build_warehouse(spark, options), _build_rules(options)
        ),
        options,
    )


def run_all(spark: SparkSession, options: Options) -> None:
    """Load a folder of raw inputs, screen its messages and report on every card."""
    cards = end_to_end.run_pipeline(
        spark, options.inputs, options.location, _build_rules(options)
    )
    _write_or_show(cards, options)


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a folder of raw inputs."""
    _write_or_show(all_queries()[options.name](spark, options.inputs), options)


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    """Options that several commands share."""
    names = ["warehouse", "rules", "snapshot", "files", "topic", "output"]
    groups = {name: argparse.ArgumentParser(add_help=False) for name in names}

    groups["warehouse"].add_argument("warehouse", help="location of the stored tables")
    groups["warehouse"].add_argument(
        "--database", help="catalog database to declare them in"
    )
    for field in fields(Rules):
        flag = f"--{field.name.replace('_', '-')}"
        note = f"default: {field.default}"
        groups["rules"].add_argument(
            flag, type=field.type, default=field.default, help=note
        )

    snapshot = groups["snapshot"]
    source = snapshot.add_mutually_exclusive_group(required=True)
    source.add_argument("--jdbc", metavar="URL", help="read a database")
    source.add_argument("--csv", metavar="PATH", help="read headerless, unquoted files")
    source.add_argument("--parquet", metavar="PATH", help="read a stored copy")
    snapshot.add_argument(
        "--escaped", action="store_true", help="--csv names files of an export"
    )
    snapshot.add_argument(
        "--export-to", help="folder for the export; default: in the warehouse"
    )
    snapshot.add_argument("--split-by", help="column whose ranges are read in parallel")
    snapshot.add_argument("--connections", type=int, default=8)
    snapshot.add_argument("--user")
    snapshot.add_argument(
        "--password-variable", help="environment variable with the password"
    )

    groups["files"].add_argument("files", help="a file, a folder or a glob")
    topic = groups["topic"]
    topic.add_argument(
        "topic", help="a topic folder, or with --kafka the name of a topic"
    )
    topic.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    topic.add_argument(
        "--kafka-option", metavar="NAME=VALUE", action="append", default=[]
    )
    topic.add_argument(
        "--consumer", default="default", help="name that progress is saved under"
    )
    topic.add_argument(
        "--live", action="store_true", help="poll every second until stopped"
    )
    topic.add_argument(
        "--state-partitions", type=int, help="default: the cores at the first start"
    )
    groups["output"].add_argument(
        "--output", help="new Parquet folder; default: show some rows"
    )
    return groups


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="cardscreen", description="Screen card payments."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    groups = _build_parent_parsers()

    def command(run: Callable, *shared: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        parents = [groups[group] for group in shared]
        summary = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        added.set_defaults(run=run)
        return added

    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    command(import_members, "warehouse", "snapshot").add_argument(
        "--table", default="card_member"
    )
    command(import_scores, "warehouse", "snapshot").add_argument(
        "--table", default="member_score"
    )
    command(load_export, "warehouse").add_argument(
        "folder", help="where the imports exported to"
    )
    command(load_postcodes, "warehouse", "files")
    command(load_history, "warehouse", "files")
    command(refresh_profiles, "warehouse", "rules")
    command(total_verdicts, "warehouse", "output")
    command(backfill, "warehouse", "files", "rules").add_argument(
        "--name", required=True
    )
    command(train, "warehouse").add_argument("--held-out-from", required=True, **day)
    command(compact, "warehouse")
    command(archive, "warehouse", "rules").add_argument(
        "--before", required=True, **day
    )
    command(summarise, "warehouse").add_argument("--since", **day)
    command(superseded, "warehouse")
    command(sql, "warehouse", "output").add_argument("statement")
    command(report, "warehouse", "rules", "output").add_argument(
        "name", choices=REPORTS
    )

    streaming = command(screen, "warehouse", "topic", "rules")
    streaming.add_argument(
        "--total-verdicts", action="store_true", help="after every batch"
    )
    replaying = command(replay, "warehouse", "files", "rules", "output")
    replaying.add_argument(
        "--batch", type=int, default=1, help="batch_no of the first message"
    )
    monitoring = command(monitor, "warehouse", "topic", "rules", "output")
    monitoring.add_argument("name", choices=MONITORS)
    publishing = command(publish)
    publishing.add_argument("messages", help="Parquet table of messages")
    publishing.add_argument("topic", help="topic folder")
    everything = command(run_all, "rules", "output")
    everything.add_argument("inputs", help="folder of raw inputs")
    everything.add_argument("location", help="location of the stored tables")
    single = command(query, "output")
    single.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    single.add_argument("inputs", help="folder of raw inputs")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in a new session unless one is given."""
    options = build_parser().parse_args(arguments)
    options.run(spark or build_session(), options)
