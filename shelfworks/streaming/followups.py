"""Detect documents that change shortly after insertion, leaving the captured version stale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfworks.model import BOOK_COLLECTION, Namespace, Table
from shelfworks.operators.conform import conform
from shelfworks.operators.frames import union_by_name
from shelfworks.operators.joins import tiled_join
from shelfworks.operators.messages import NON_INSERT_OPERATIONS, document_events
from shelfworks.sources.scratch import materialize
from shelfworks.sources.store import Store
from shelfworks.streaming.runner import StreamRunner, new_events

# A change counts as a follow-up if it occurs within 24 hours after the insert.
FOLLOWUP_WINDOW_MICROS = 24 * 3_600 * 10**6

_EVENT = {"doc_id": "string", "sku": "string", "operation_type": "string"}

DOCUMENT_EVENTS = Table(
    "document_events",
    {"event_seq": "bigint", "micros": "bigint", **_EVENT},
    ("event_seq",),
)
FOLLOWUPS = Table(
    "insert_followups",
    {"insert_seq": "bigint", "change_seq": "bigint", **_EVENT, "delay_us": "bigint"},
    ("insert_seq", "change_seq"),
)


def track_followups(
    log: DataFrame,
    target: Store,
    run: StreamRunner,
    namespace: Namespace = BOOK_COLLECTION,
) -> StreamingQuery:
    """Append each (insert, follow-up change) pair to ``FOLLOWUPS`` once both events have arrived.

    A stream-stream join would have to drop late events or keep unbounded state. Instead, events are
    stored in a narrow table, and each batch reads only its own time range plus a day on either side.
    """
    target.create(DOCUMENT_EVENTS, FOLLOWUPS)

    def process_batch(changes: DataFrame, batch: str) -> None:
        existing_events = target.read(DOCUMENT_EVENTS)
        events = new_events(changes, existing_events.select("event_seq"))
        incoming_events = materialize(conform(events, "full_document", ["sku"]))
        time_bounds = incoming_events.agg(
            F.min("micros") - FOLLOWUP_WINDOW_MICROS,
            F.max("micros") + FOLLOWUP_WINDOW_MICROS,
        ).first()
        candidate_events = existing_events.filter(F.col("micros").between(*time_bounds))
        # Write the events last so that they still count as new if the batch is retried.
        target.append(
            FOLLOWUPS, find_new_followups(incoming_events, candidate_events), batch
        )
        target.append(DOCUMENT_EVENTS, incoming_events, batch)

    events = document_events(log, namespace)
    projected_events = events.filter(
        F.col("operation_type").isin("insert", *NON_INSERT_OPERATIONS)
    ).selectExpr(
        "event_seq",
        "unix_micros(cluster_time) AS micros",
        "doc_id",
        "operation_type",
        "IF(operation_type = 'insert', full_document, NULL) AS full_document",
    )
    return run.start_by_ranges(projected_events, process_batch, "event_seq")


def find_new_followups(
    incoming_events: DataFrame, existing_events: DataFrame
) -> DataFrame:
    """Find (insert, follow-up) pairs of ``DOCUMENT_EVENTS`` rows with at least one incoming event.

    The join key is document ID and day, so an insert is compared only with changes from the same
    day or the next.
    """
    events = union_by_name(
        [incoming_events.withColumn("is_new", F.lit(True)), existing_events]
    ).withColumn(
        "day", F.col("micros") - F.pmod("micros", F.lit(FOLLOWUP_WINDOW_MICROS))
    )
    inserts = events.filter("operation_type = 'insert'").selectExpr(
        "doc_id",
        f"explode(array(day, day + {FOLLOWUP_WINDOW_MICROS})) AS day",
        "event_seq AS insert_seq",
        "micros AS inserted_at",
        "sku",
        "is_new AS insert_is_new",
    )
    changes = events.filter("operation_type <> 'insert'").selectExpr(
        "doc_id", "day", "event_seq AS change_seq", "micros", "operation_type", "is_new"
    )
    return (
        tiled_join(inserts, changes, "insert_seq", "change_seq")
        .withColumn("delay_us", F.col("micros") - F.col("inserted_at"))
        .filter(
            f"change_seq > insert_seq AND delay_us BETWEEN 0 AND {FOLLOWUP_WINDOW_MICROS}"
        )
        .filter("insert_is_new OR is_new")
        .select(*FOLLOWUPS.columns)
    )
