"""Sessionize insert events into crawler runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfworks.model import Table
from shelfworks.operators.conform import conform
from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.joins import lookup
from shelfworks.sources.scratch import materialize
from shelfworks.sources.store import Store
from shelfworks.streaming.runner import StreamRunner, new_events

# Inserts that are at most 30 minutes apart belong to the same run.
SESSION_GAP_MICROS = 30 * 60 * 10**6

_NAMESPACE_COLUMNS = {"ns_db": "string", "ns_coll": "string"}

CRAWL_INSERTS = Table(
    "crawl_inserts",
    {"event_seq": "bigint", **_NAMESPACE_COLUMNS, "micros": "bigint", "sku": "string"},
    ("event_seq",),
)
# Each batch appends a revision of every run it could have changed; see ``read_current_runs``.
RUN_REVISIONS = Table(
    "crawl_runs",
    {
        **_NAMESPACE_COLUMNS,
        "run_start": "timestamp",
        "run_end": "timestamp",
        "inserts": "bigint",
        "distinct_skus": "bigint",
    },
    (*_NAMESPACE_COLUMNS, "run_start"),
)


def track_crawl_runs(
    log: DataFrame, target: Store, run: StreamRunner
) -> StreamingQuery:
    """Record crawler runs in ``RUN_REVISIONS``, including each namespace's in-progress run.

    An exact distinct count in a session window would require holding all of a run's SKUs in one
    state row. Instead, inserts are stored in a narrow table and the runs a batch could affect are
    recomputed from it. A late insert can therefore extend or merge runs of any age.
    """
    target.create(CRAWL_INSERTS, RUN_REVISIONS)

    def process_batch(inserts: DataFrame, batch: str) -> None:
        events = new_events(inserts, target.read(CRAWL_INSERTS, "event_seq"))
        target.append(CRAWL_INSERTS, conform(events, "full_document", ["sku"]), batch)
        earliest_micros = inserts.agg(F.min("micros")).first()[0]
        if earliest_micros is not None:
            target.append(
                RUN_REVISIONS, _recompute_affected_runs(target, earliest_micros), batch
            )

    inserts = log.filter("operation_type = 'insert'").selectExpr(
        "event_seq",
        "ns.db AS ns_db",
        "ns.coll AS ns_coll",
        "unix_micros(cluster_time) AS micros",
        "full_document",
    )
    return run.start_on_log(
        inserts.dropna(subset=list(_NAMESPACE_COLUMNS)), process_batch
    )


def read_current_runs(target: Store) -> DataFrame:
    """Return the latest revision of each run.

    Runs only grow, so a revision is superseded if another revision contains its time range.
    """
    revision_window = Window.partitionBy(*_NAMESPACE_COLUMNS).orderBy(
        "run_start", F.desc("inserts")
    )
    max_previous_end = F.max("run_end").over(
        revision_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    revisions = target.read(RUN_REVISIONS).withColumn(
        "covered", F.col("run_end") <= max_previous_end
    )
    return revisions.filter("covered IS NOT TRUE").drop("covered")


def crawl_runs(inserts: DataFrame) -> DataFrame:
    """Sessionize ``CRAWL_INSERTS`` rows into runs.

    Inserts are bucketed into time slots as long as the session gap, so all inserts in a slot belong
    to the same run. The gap detection window then processes at most 48 rows per day and namespace,
    regardless of insert volume.
    """
    bucketed_inserts = inserts.withColumn(
        "slot", F.col("micros") - F.pmod("micros", F.lit(SESSION_GAP_MICROS))
    )
    slot_bounds = aggregate_by(
        bucketed_inserts,
        [*_NAMESPACE_COLUMNS, "slot"],
        first=F.min("micros"),
        last=F.max("micros"),
    )
    slot_window = Window.partitionBy(*_NAMESPACE_COLUMNS).orderBy("slot")
    starts_new_run = (
        F.col("first") - F.lag("last").over(slot_window) > SESSION_GAP_MICROS
    )
    slot_run_ids = slot_bounds.withColumn("after_gap", starts_new_run).select(
        *_NAMESPACE_COLUMNS,
        "slot",
        F.count_if("after_gap").over(slot_window).alias("run")
    )
    return aggregate_by(
        lookup(bucketed_inserts, materialize(slot_run_ids), spread_by="event_seq"),
        [*_NAMESPACE_COLUMNS, "run"],
        run_start=F.timestamp_micros(F.min("micros")),
        run_end=F.timestamp_micros(F.max("micros")),
        inserts=F.count("*"),
        distinct_skus=F.count_distinct("sku"),
    ).drop("run")


def _recompute_affected_runs(target: Store, earliest_micros: int) -> DataFrame:
    """Recompute runs that end no earlier than one session gap before ``earliest_micros``."""
    is_affected = F.unix_micros("run_end") >= earliest_micros - SESSION_GAP_MICROS
    min_start_expr = F.least(F.min(F.unix_micros("run_start")), F.lit(earliest_micros))
    start_micros = (
        target.read(RUN_REVISIONS).filter(is_affected).agg(min_start_expr).first()[0]
    )
    recomputed_runs = crawl_runs(
        target.read(CRAWL_INSERTS).filter(F.col("micros") >= start_micros)
    )
    return recomputed_runs.filter(is_affected)
