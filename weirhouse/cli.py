"""The command line: ``python -m weirhouse``, or ``spark-submit weirhouse/__main__.py``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame

from weirhouse import plans
from weirhouse.deployment import (
    DOWNSTREAM_JOBS,
    build_downstream_job,
    build_job,
    load_config,
)
from weirhouse.operators import maintenance
from weirhouse.runtime import collect_bounded
from weirhouse.session import build_session
from weirhouse.sinks.table import RemovalNeeded, Table
from weirhouse.sources.archive import ArchiveSource
from weirhouse.sources.assignment import UnknownEnvironment
from weirhouse.streaming.ingest import IngestJob


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every function of ``weirhouse.plans`` that takes ``(spark, data_dir)``, by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def ingest(arguments: argparse.Namespace) -> None:
    """Stream an environment's topics into their tables."""
    job = _build_job_from_args(arguments)
    if arguments.catch_up:
        job.catch_up()
    else:
        job.start().awaitTermination()


def follow(arguments: argparse.Namespace) -> None:
    """Run a further stream over an environment's topics, such as a monitor."""
    job = _build_job_from_args(arguments)
    trigger_seconds = None if arguments.catch_up else job.settings.trigger_seconds
    build_downstream_job(job, arguments.stream).start(
        job.messages(), trigger_seconds
    ).awaitTermination()


def backfill(arguments: argparse.Namespace) -> None:
    """Rebuild the table partitions that an archive of messages covers."""
    job = _build_job_from_args(arguments)
    for topic, rows in (
        job.loader().backfill(_read_archive(job, arguments), job.assignment).items()
    ):
        print(f"{topic}: {rows} rows")


def redrive(arguments: argparse.Namespace) -> None:
    """Land the quarantined messages that decode with their writer schema by now."""
    job = _build_job_from_args(arguments)
    loader = job.loader()
    for topic in job.assignment.topics:
        print(f"{topic}: {loader.redrive(topic)} rows")


def repair(arguments: argparse.Namespace) -> None:
    """Fill in null payloads from an archive, decoding with writer schemas."""
    job = _build_job_from_args(arguments)
    archive = _read_archive(job, arguments)
    catalog = job.schemas()
    for topic, table in _get_existing_tables(job).items():
        changed = maintenance.repair_payloads(
            table, archive, catalog, topic, job.settings
        )
        print(f"{topic}: {len(changed)} partitions repaired")


def rollback(arguments: argparse.Namespace) -> None:
    """Take one batch back out of an environment's topic tables."""
    undo = partial(maintenance.roll_back_batch, batch_no=arguments.batch)
    _remove_rows(_build_job_from_args(arguments), undo, "partitions held the batch")


def compact(arguments: argparse.Namespace) -> None:
    """Merge the small files of an environment's topic tables."""
    for topic, table in _get_existing_tables(_build_job_from_args(arguments)).items():
        days = [(str(day),) for day in arguments.day] if arguments.day else None
        changed = maintenance.compact_files(table, arguments.max_rows, days)
        print(f"{topic}: {len(changed)} partitions compacted")


def expire(arguments: argparse.Namespace) -> None:
    """Enforce a retention period on an environment's topic tables."""
    retain = partial(maintenance.expire_days, keep_days=arguments.keep_days)
    _remove_rows(_build_job_from_args(arguments), retain, "days expired")


def verify(arguments: argparse.Namespace) -> None:
    """Check the topic tables against an archive; fail if messages are missing or surplus."""
    job = _build_job_from_args(arguments)
    differing = job.verify(_read_archive(job, arguments)).filter(
        "n_missing > 0 OR n_surplus > 0"
    )
    findings = [
        f"{row.topic}/{row.partition_no}: {row.n_missing} missing, {row.n_surplus} surplus"
        for row in sorted(collect_bounded(differing, "broker partitions"))
    ]
    if findings:
        raise SystemExit("\n".join(findings))
    print("every archived message has landed")


def status(arguments: argparse.Namespace) -> None:
    """Compare each topic table's rows with its audit trail."""
    job = _build_job_from_args(arguments)
    job.reconcile().orderBy("topic").show(len(job.assignment.topics), truncate=False)


def run(arguments: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of tables."""
    result = discover_jobs()[arguments.job](
        build_session(arguments.job), arguments.data
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, function in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command that they name."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weirhouse").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except UnknownEnvironment as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weirhouse")
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__, help=command.__doc__, parents=shared
        )
        own.set_defaults(command=command)
        return own

    deployed = argparse.ArgumentParser(add_help=False)
    deployed.add_argument("--config", required=True, help="the deployment's TOML file")
    deployed.add_argument("--environment", required=True)
    archived = argparse.ArgumentParser(add_help=False)
    archived.add_argument("--archive", required=True, help="Parquet files of messages")
    streamed = argparse.ArgumentParser(add_help=False)
    streamed.add_argument(
        "--catch-up", action="store_true", help="stop once nothing is left"
    )

    add(ingest, deployed, streamed)
    add(follow, deployed, streamed).add_argument("stream", choices=DOWNSTREAM_JOBS)
    add(status, deployed)
    add(verify, deployed, archived)
    add(backfill, deployed, archived)
    add(repair, deployed, archived)
    add(redrive, deployed)
    add(rollback, deployed).add_argument("--batch", type=int, required=True)
    add(expire, deployed).add_argument("--keep-days", type=int, required=True)

    compacting = add(compact, deployed)
    compacting.add_argument(
        "--max-rows", type=int, default=1_000_000, help="rows per file"
    )
    compacting.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="only this day; can be repeated",
    )

    add(jobs)
    running = add(run)
    running.add_argument("job", choices=discover_jobs(), metavar="job")
    running.add_argument("--data", required=True, help="the folder of tables")
    running.add_argument(
        "--output", help="a new folder for the result, instead of showing it"
    )
    return parser


def _build_job_from_args(arguments: argparse.Namespace) -> IngestJob:
    config = load_config(arguments.config, arguments.environment)
    spark = build_session(f"weirhouse-{arguments.environment}", config.get("spark"))
    return build_job(spark, config, arguments.environment)


def _remove_rows(
    job: IngestJob, remove: Callable[[Table], Sequence], what: str
) -> None:
    """Apply ``remove`` to every table, and fail if folders have to go first; see ``Location``."""
    folders = []
    for topic, table in _get_existing_tables(job).items():
        try:
            print(f"{topic}: {len(remove(table))} {what}")
        except RemovalNeeded as needed:
            print(f"{topic}: unchanged")
            folders += needed.folders
    if folders:
        raise SystemExit(
            "\n".join(["remove these folders and run the command again:", *folders])
        )


def _get_existing_tables(job: IngestJob) -> dict[str, Table]:
    tables = {topic: job.lake.table(topic) for topic in job.assignment.topics}
    return {topic: table for topic, table in tables.items() if table.exists()}


def _read_archive(job: IngestJob, arguments: argparse.Namespace) -> DataFrame:
    return ArchiveSource(arguments.archive).read(job.lake.spark)
