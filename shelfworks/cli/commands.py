"""The commands. Each returns counts to print, a streaming query to wait for, or nothing."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql.streaming import StreamingQuery

from shelfworks.cli.options import Invocation, Options
from shelfworks.functions.text import collated_key, unicode_key
from shelfworks.model import (
    CHANGE_LOG,
    DOCUMENTS,
    FIXES,
    INCOMING_BOOKS,
    INCOMING_PAIRS,
    QUARANTINED,
    STAGING,
)
from shelfworks.plans.changes.replica import Replica
from shelfworks.plans.documents.backfill import backfill_staging
from shelfworks.plans.reports.catalog import export_catalog
from shelfworks.plans.staging.compaction import compact_staging
from shelfworks.plans.staging.golden_records import write_golden_records
from shelfworks.plans.warehouse import databases, handed_in, maintenance
from shelfworks.plans.warehouse.load import load_warehouse
from shelfworks.plans.warehouse.replay import replay_quarantine
from shelfworks.queries import QUERIES
from shelfworks.session import build_session
from shelfworks.sources import kafka
from shelfworks.sources.jdbc import JdbcStore
from shelfworks.streaming import (
    archive,
    crawl_runs,
    first_seen,
    followups,
    health,
    loads,
    prices,
)
from shelfworks.streaming.capture import (
    ENRICHED_EVENTS,
    capture_changes,
    enrich_updates,
)
from shelfworks.streaming.flow import refresh_catalog
from shelfworks.streaming.sync import sync_warehouse

_MONITOR_TABLES = (
    archive.ARCHIVE,
    health.HOURLY_METRICS,
    first_seen.UNIQUE_INSERTS,
    first_seen.NEW_BOOKS,
    prices.PRICE_POINTS,
    crawl_runs.CRAWL_INSERTS,
    crawl_runs.RUN_REVISIONS,
    followups.DOCUMENT_EVENTS,
    followups.FOLLOWUPS,
    ENRICHED_EVENTS,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failure raises, and so ends the process with an error."""
    given = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfworks").setLevel(logging.INFO)
    result = given.action(
        Invocation(build_session(f"shelfworks {given.command}"), given)
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        print(json.dumps(result))


def capture(job: Invocation) -> StreamingQuery:
    """Publish the collection's documents and then its logged inserts."""
    source = job.folder("source")
    return capture_changes(
        source, job.topics(), job.run(), job.namespace(), job.given.prefix
    )


def relay(job: Invocation) -> StreamingQuery:
    """Send published messages on to Kafka."""
    messages = job.topics().stream()
    servers = job.given.kafka
    per_key = job.given.order_per_key
    return job.run().start_by_ranges(
        messages, lambda rows, _: kafka.write_messages(rows, servers, per_key)
    )


def stage(job: Invocation) -> StreamingQuery:
    """Append the feed's inserted documents to staging."""
    stores = job.store("staging"), job.folder("quarantine")
    return loads.stage_feed(
        job.feed(), *stores, job.run(), job.namespace(), job.rules()
    )


def backfill(job: Invocation) -> int:
    """Fill staging from the stored collection, for a feed that has no initial copy."""
    documents = job.folder("source").read(DOCUMENTS)
    return backfill_staging(
        documents, job.folder("staging"), job.folder("quarantine"), job.rules()
    )


def load(job: Invocation) -> dict[str, int]:
    """Add to the warehouse whatever it lacks of staging."""
    return load_warehouse(job.store("staging"), job.loader())


def load_databases(job: Invocation) -> dict[str, int]:
    """Load the database at STAGING_JDBC_URL into the one at WAREHOUSE_JDBC_URL."""
    fold_sku = unicode_key if job.given.unicode_skus else collated_key
    return databases.load_between_databases(
        job.spark, job.folder("quarantine"), fold_sku=fold_sku
    )


def load_keyless(job: Invocation) -> dict[str, int]:
    """Load a table without key or order from the database at STAGING_JDBC_URL."""
    staging = JdbcStore.from_environment(job.spark, "staging")
    return databases.load_keyless(
        staging, job.loader(), job.given.table, job.given.split
    )


def load_new(job: Invocation) -> StreamingQuery:
    """Load only the staging rows that have arrived since the last run."""
    return loads.load_staging_stream(
        job.folder("staging").stream(STAGING), job.loader(), job.run()
    )


def load_feed(job: Invocation) -> StreamingQuery:
    """Load the feed's inserted documents straight into the warehouse."""
    return loads.load_feed(
        job.feed(), job.loader(), job.run(), job.namespace(), job.rules()
    )


def sync(job: Invocation) -> StreamingQuery:
    """Carry the feed's inserts, updates and deletes through to books and their authors."""
    stores = job.folder("warehouse"), job.folder("quarantine")
    return sync_warehouse(job.feed(), *stores, job.run(), job.namespace(), job.rules())


def replay(job: Invocation) -> int:
    """Load the quarantined rows that editors' corrections have mended."""
    rows, fixes = map(job.folder("source").read, (QUARANTINED, FIXES))
    return replay_quarantine(rows, fixes, job.loader(), job.folder("quarantine"))


def hand_in(job: Invocation) -> dict[str, dict[str, int]]:
    """Check and load another loader's books, and then its book-author pairs."""
    source = job.folder("source")
    stores = (job.store("warehouse"), job.folder("quarantine"))
    counts = {}
    loaders = {
        INCOMING_BOOKS: handed_in.load_books,
        INCOMING_PAIRS: handed_in.load_pairs,
    }
    for table, add in loaders.items():
        outcomes = add(source.read(table), *stores, job.given.batch)
        counts[table.name] = dict(outcomes.groupBy("outcome").count().collect())
    return counts


def refresh(job: Invocation) -> dict[str, int]:
    """Capture, stage and load in one go."""
    stages = job.folder("source"), job.topics(), job.store("staging"), job.loader()
    settings = job.namespace(), job.given.prefix, job.rules(), job.given.batch_size
    return refresh_catalog(*stages, job.given.checkpoint, *settings)


def watch_feed(job: Invocation) -> StreamingQuery:
    """Keep an archive of the feed, its hourly health, or its inserts without redeliveries."""
    feed, target = job.feed(), job.folder("target")
    if job.given.what == "archive":
        return archive.archive_feed(feed, target, job.run())
    watch = (
        health.monitor_feed
        if job.given.what == "health"
        else first_seen.deduplicate_inserts
    )
    return watch(feed, target, job.run(), job.namespace())


def watch_books(job: Invocation) -> StreamingQuery:
    """Keep a list of the feed's new books or price changes."""
    watch = (
        prices.track_prices
        if job.given.what == "prices"
        else first_seen.announce_new_books
    )
    stores = job.store("warehouse"), job.folder("target")
    return watch(job.feed(), *stores, job.run(), job.namespace())


def watch_log(job: Invocation) -> StreamingQuery:
    """Keep a list of the log's crawler runs, quickly changed inserts, or events with documents."""
    source = job.folder("source")
    target = job.folder("target")
    if job.given.what == "documents":
        return enrich_updates(source, target, job.run(), job.namespace())
    if job.given.what == "runs":
        return crawl_runs.track_crawl_runs(source.stream(CHANGE_LOG), target, job.run())
    return followups.track_followups(
        source.stream(CHANGE_LOG), target, job.run(), job.namespace()
    )


def replicate(job: Invocation) -> None:
    """Bring a typed replica of the collection up to date with the change log."""
    source = job.folder("source")
    replica = Replica(job.folder("target"))
    replica.apply(source.read(CHANGE_LOG), source.read(DOCUMENTS), job.namespace())


def compact(job: Invocation) -> int:
    """Rewrite staging without repeated rows."""
    return compact_staging(job.folder("staging"))


def upsert(job: Invocation) -> None:
    """Merge the latest staged prices and ratings into the book table."""
    maintenance.upsert_books(
        job.store("staging").read(STAGING), job.folder("warehouse")
    )


def repair_links(job: Invocation) -> None:
    """Repoint the book ids that no crawl of the book supports."""
    maintenance.repair_book_links(
        job.store("staging").read(STAGING), job.folder("warehouse")
    )


def merge_authors(job: Invocation) -> None:
    """Merge stored authors that differ only in case, spacing or Unicode form."""
    maintenance.merge_author_variants(job.folder("warehouse"))


def consolidate(job: Invocation) -> dict[str, int]:
    """Rewrite the warehouse's many small files as few."""
    return maintenance.compact_tables(job.folder("warehouse"))


def consolidate_monitors(job: Invocation) -> dict[str, int]:
    """Rewrite the many small files that the watch commands leave as few."""
    return maintenance.compact_tables(job.folder("target"), _MONITOR_TABLES)


def golden_records(job: Invocation) -> int:
    """Replace the table with one best record per book."""
    return write_golden_records(
        job.store("staging").read(STAGING), job.folder("target")
    )


def export(job: Invocation) -> int:
    """Replace the wide catalogue for analysts."""
    return export_catalog(job.store("warehouse"), job.folder("target"))


def query(job: Invocation) -> None:
    """Run a query on a folder of tables, which stays as it is."""
    result = QUERIES[job.given.name](job.spark, job.given.source)
    if job.given.output:
        result.write.parquet(job.given.output)
    else:
        result.show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("shelfworks")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(action: Callable[[Invocation], object], *kinds: str) -> Options:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(action=action)
        if kinds:
            command.add_argument("what", choices=kinds)
        return Options(command)

    add(capture).locations("source", "topics").collection().stream().batches()
    relaying = add(relay).locations("topics").stream().batches().parser
    relaying.add_argument("--kafka", required=True)
    relaying.add_argument(
        "--order-per-key",
        action="store_true",
        help="send in parallel, in order only within a key",
    )
    add(stage).feed().locations("staging", "quarantine").cleaning()
    add(backfill).locations("source", "staging", "quarantine").cleaning()
    add(load).locations("staging", "warehouse", "quarantine").loading()
    add(load_databases).locations("quarantine").loading()
    keyless = add(load_keyless).locations("warehouse", "quarantine").loading().parser
    keyless.add_argument("--table", default=databases.KEYLESS_STAGING.name)
    keyless.add_argument(
        "--split",
        action="append",
        metavar="SQL",
        help="condition for one connection's rows",
    )
    add(load_new).locations(
        "staging", "warehouse", "quarantine"
    ).loading().stream().batches()
    add(load_feed).feed().locations("warehouse", "quarantine").loading().cleaning()
    add(sync).feed().locations("warehouse", "quarantine").cleaning()
    add(replay).locations("source", "warehouse", "quarantine").loading()
    add(hand_in).locations("source", "warehouse", "quarantine").parser.add_argument(
        "--batch",
        help="a name for this delivery, so that a rerun quarantines nothing twice",
    )
    flow = ("source", "topics", "staging", "warehouse", "quarantine", "checkpoint")
    add(refresh).locations(*flow).collection().cleaning().loading().batches()
    add(watch_feed, "archive", "health", "inserts").feed().locations("target")
    add(watch_books, "new", "prices").feed().locations("warehouse", "target")
    log_watchers = add(watch_log, "runs", "followups", "documents")
    log_watchers.locations("source", "target").collection().stream().batches()
    add(replicate).locations("source", "target").collection()
    add(compact).locations("staging")
    add(upsert).locations("staging", "warehouse")
    add(repair_links).locations("staging", "warehouse")
    add(merge_authors).locations("warehouse")
    add(consolidate).locations("warehouse")
    add(consolidate_monitors).locations("target")
    add(golden_records).locations("staging", "target")
    add(export).locations("warehouse", "target")
    _add_queries_epilog(add(query).locations("source").parser)
    return parser


def _add_queries_epilog(command: argparse.ArgumentParser) -> None:
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument(
        "--output", help="new folder for the result; without it, some rows print"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    )
