"""Audits for data loss between the source collection and the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.operators.conform import conform
from shelfworks.operators.frames import (
    union_by_name,
    aggregate_by,
    repartition_if_small,
)
from shelfworks.operators.joins import absent, lookup
from shelfworks.operators.messages import (
    NON_INSERT_OPERATIONS,
    book_inserts,
    snapshot_first_order,
    union_snapshot_and_inserts,
    document_events,
    deduplicate_events,
)
from shelfworks.operators.ordering import KeyOrder
from shelfworks.plans.changes.replica import (
    extract_field_changes,
    build_initial_state,
    apply_changes,
)
from shelfworks.sources.scratch import materialize


def reconcile_skus(
    documents: DataFrame, messages: DataFrame, staged: DataFrame, books: DataFrame
) -> DataFrame:
    """Count each SKU's records per pipeline stage and report the ``furthest_stage`` it reached."""
    stages = {
        "collection": conform(repartition_if_small(documents), "doc_json", ["sku"]),
        "feed": book_inserts(repartition_if_small(messages), ["sku"]),
        "staging": staged,
        "warehouse": books,
    }
    sku_stages = union_by_name(
        df.select("sku", F.lit(index).alias("stage"))
        for index, df in enumerate(stages.values())
    )
    stage_counts = {
        stage: F.count_if(F.col("stage") == index) for index, stage in enumerate(stages)
    }
    return aggregate_by(
        sku_stages.dropna(),
        ["sku"],
        documents=stage_counts["collection"],
        messages=stage_counts["feed"],
        staging_rows=stage_counts["staging"],
        in_warehouse=stage_counts["warehouse"] > 0,
        furthest_stage=F.lit(list(stages))[F.max("stage")],
    )


def find_missed_changes(
    change_log: DataFrame, documents: DataFrame, books: DataFrame
) -> DataFrame:
    """Find documents with changes dropped by insert-only CDC, flagging those in the warehouse."""
    events = document_events(change_log)
    operation = F.col("operation_type")
    missed_time = F.when(operation.isin(*NON_INSERT_OPERATIONS), F.col("cluster_time"))
    missed_changes = aggregate_by(
        events.select(
            "doc_id", "event_seq", "operation_type", "cluster_time"
        ).distinct(),
        ["doc_id"],
        **{f"{name}s": F.count_if(operation == name) for name in NON_INSERT_OPERATIONS},
        first_missed_time=F.min(missed_time),
        last_missed_time=F.max(missed_time),
        last_operation=F.max_by(operation, "event_seq"),
    ).dropna(subset="first_missed_time")

    warehouse_skus = books.selectExpr("sku", "true AS in_warehouse")
    captured_skus = lookup(
        _get_captured_skus(events, documents), warehouse_skus, spread_by="doc_id"
    )
    return missed_changes.join(captured_skus, "doc_id", "left").fillna(
        False, "in_warehouse"
    )


def find_withdrawn_books(
    change_log: DataFrame, documents: DataFrame, books: DataFrame
) -> DataFrame:
    """Find warehouse books whose SKU was once in the source collection but no longer is.

    ``withdrawn_at`` is when the last document with that SKU was deleted or assigned another SKU.
    """
    initial_state = materialize(build_initial_state(documents, ["sku"]))
    changes = extract_field_changes(document_events(change_log), ["sku"]).filter(
        "sets[0]"
    )
    changes = materialize(deduplicate_events(changes))
    active_skus = (
        apply_changes(initial_state, changes, ["sku"])
        .filter("NOT is_deleted")
        .select("sku")
        .distinct()
    )

    event_order = KeyOrder(["doc_id"], "position")
    sku_state = F.expr("struct(IF(is_deleted, NULL, sku) AS sku) AS held")
    sku_history = union_by_name([initial_state, changes]).select(
        "doc_id", snapshot_first_order().alias("position"), "cluster_time", sku_state
    )
    sku_transitions = event_order.previous(
        event_order.slice(sku_history), "held", "before"
    ).filter("before <> held")
    removed_skus = aggregate_by(
        sku_transitions,
        ["before.sku"],
        documents=F.count_distinct("doc_id"),
        withdrawn_at=F.max("cluster_time"),
    )
    withdrawn = absent(removed_skus, active_skus).join(books, "sku")
    return withdrawn.select("sku", "ten_sach", "documents", "withdrawn_at")


def _get_captured_skus(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each document's SKU from the initial snapshot, falling back to its first insert."""
    inserts = events.filter("operation_type = 'insert'")
    skus = conform(
        repartition_if_small(union_snapshot_and_inserts(documents, inserts)),
        "doc_json",
        ["sku"],
    )
    return materialize(
        aggregate_by(skus, ["doc_id"], sku=F.min_by("sku", snapshot_first_order()))
    )
