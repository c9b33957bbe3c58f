"""A typed replica of the collection, maintained from CDC events of all operation types.

Events aren't replayed sequentially. A document exists unless its latest insert, replace or delete
was a delete, and each field takes its value from the latest event that set it. Both are aggregates,
so a hot key with millions of events is partially aggregated on the map side.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.documents import find_fields, typed_value
from shelfworks.functions.text import ascii_lower
from shelfworks.model import BOOK_COLLECTION, FIELDS, Namespace, Table, get_field_types
from shelfworks.operators.conform import conform
from shelfworks.operators.frames import (
    evaluate_once,
    union_by_name,
    aggregate_by,
    repartition_if_small,
)
from shelfworks.operators.messages import (
    NON_INSERT_OPERATIONS,
    snapshot_first_order,
    document_events,
)
from shelfworks.sources.parquet import ParquetStore


class Replica:
    """Maintains ``document_state``: the selected fields of each document, keyed by ``doc_id``.

    Deleted documents remain as tombstones (``is_deleted``), and each row records its
    ``last_event_seq``. Reapplying events is therefore idempotent, even after later events.
    """

    def __init__(self, store: ParquetStore, fields: Iterable[str] = FIELDS):
        self._store = store
        self._fields = get_field_types(*fields)
        metadata_columns = {"last_event_seq": "bigint", "is_deleted": "boolean"}
        columns = {"doc_id": "string", **self._fields, **metadata_columns}
        self._table = Table("document_state", columns, ("doc_id",))

    def apply(
        self,
        change_log: DataFrame,
        snapshot: DataFrame,
        namespace: Namespace = BOOK_COLLECTION,
    ) -> None:
        """Merge the next change log batch. ``snapshot`` is read only for the initial load."""
        is_initialized = self._store.has(self._table)
        state = (
            self._store.read(self._table)
            if is_initialized
            else build_initial_state(snapshot, self._fields)
        )
        changes = extract_field_changes(
            document_events(change_log, namespace), self._fields
        )
        self._store.replace(self._table, apply_changes(state, changes, self._fields))

    def documents(self) -> DataFrame:
        """Return the current documents, excluding tombstones."""
        return self._store.read(self._table).filter("NOT is_deleted").drop("is_deleted")


def build_initial_state(snapshot: DataFrame, fields: Collection[str]) -> DataFrame:
    """Convert snapshot documents to the replica schema."""
    typed = conform(repartition_if_small(snapshot), "doc_json", fields)
    return typed.selectExpr(
        "*", "bigint(NULL) AS last_event_seq", "false AS is_deleted"
    )


def extract_field_changes(events: DataFrame, fields: Collection[str]) -> DataFrame:
    """Extract each event's field values, per-field write flags (``sets``) and ``is_deleted``."""
    operation = F.col("operation_type")
    is_update = operation == "update"
    payload = F.when(is_update, F.col("update_description.updated_fields"))
    raw_fields = find_fields(payload.otherwise(F.col("full_document")), fields)
    write_events = repartition_if_small(
        events.filter(operation.isin("insert", *NON_INSERT_OPERATIONS))
    )
    removed_fields = F.transform("update_description.removed_fields", ascii_lower)
    parsed = evaluate_once(write_events, "fields", raw_fields).withColumn(
        "removed", removed_fields
    )

    values, set_conditions = [], []
    for index, name in enumerate(fields):
        field = F.col("fields")[index]
        is_removed = F.array_contains("removed", name).eqNullSafe(True)
        values.append(
            F.when(~(is_update & is_removed), typed_value(field, FIELDS[name])).alias(
                name
            )
        )
        set_conditions.append(~is_update | is_removed | field.isNotNull())
    is_deleted = F.when(~is_update, operation == "delete").alias("is_deleted")
    set_flags = F.array(*set_conditions).alias("sets")
    return parsed.select(
        "doc_id", "event_seq", "cluster_time", *values, set_flags, is_deleted
    )


def apply_changes(
    state: DataFrame, changes: DataFrame, fields: Collection[str]
) -> DataFrame:
    """Merge changes into the state, treating each state row as a change that sets every field."""
    state_as_changes = state.withColumnRenamed(
        "last_event_seq", "event_seq"
    ).withColumn("sets", F.array_repeat(F.lit(True), len(fields)))
    event_order = snapshot_first_order()
    latest_values = {
        name: F.max_by(name, F.when(F.col("sets")[index], event_order))
        for index, name in enumerate(fields)
    }
    merged = aggregate_by(
        union_by_name([state_as_changes, changes]),
        ["doc_id"],
        **latest_values,
        last_event_seq=F.max("event_seq"),
        is_deleted=F.max_by(
            "is_deleted", F.when(F.isnotnull("is_deleted"), event_order)
        ),
    )
    return merged.dropna(subset="is_deleted")
