"""Near-duplicate grouping using connected components of similar fingerprints.

Text is scanned once and never shuffled. Fingerprints are deduplicated before matching, so a large
group of duplicates costs no more to match than a single document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.llm.corpus import select_canonical_rows, text_or_empty, explode_repeats
from shelfworks.llm.simhash.fingerprints import simhash
from shelfworks.llm.simhash.links import find_spanning_edges
from shelfworks.operators.components import connected_components
from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.joins import lookup
from shelfworks.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# At distance 4, two-segment keys give about 46 keys per fingerprint, and 1 in 7,500 unrelated pairs
# collides. Three-segment keys give about 260, but only 1 in 600,000 pairs collides, making them
# cheaper from this fingerprint count upward. Neither misses any matches.
LONG_KEY_THRESHOLD = 200_000_000

# Fingerprints are small but each explodes into dozens of keys, so size partitions by row count
# rather than by bytes.
_FINGERPRINTS_PER_TASK = 20_000
_MAX_TASKS = 100_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents by linking fingerprints within a Hamming distance of ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id
    in the document's connected component) and ``kept``.

    Null texts and texts with no words get fingerprint 0 and are matched as usual. Exactly one row
    per component is kept, even with duplicate rows or ids, and non-null ids take priority over
    null ones. Other columns are ignored. Empty input returns no rows.
    """
    rows = explode_repeats(_group_duplicates(docs, shingle_words, max_distance))
    is_kept = F.expr("is_chosen AND repeat = 0").alias("kept")
    return rows.select("doc_id", "fingerprint", "component_id", is_kept)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all input columns unchanged."""
    return select_canonical_rows(
        docs, _group_duplicates(docs, shingle_words, max_distance), _digest()
    )


def _group_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashed_docs = docs.select("doc_id", _digest().alias("digest"), fingerprint)
    unique_docs = materialize(
        aggregate_by(hashed_docs, hashed_docs.columns, repeats=F.count("*"))
    )

    fingerprints = materialize(unique_docs.select("fingerprint").distinct())
    count = fingerprints.count()
    repartitioned = fingerprints.repartition(
        min(count // _FINGERPRINTS_PER_TASK + 1, _MAX_TASKS)
    )
    edges = find_spanning_edges(
        repartitioned, max_distance, 3 if count >= LONG_KEY_THRESHOLD else 2
    )
    components = materialize(
        connected_components(edges).toDF("fingerprint", "component")
    )

    joined = lookup(unique_docs, components, spread_by="doc_id")
    clustered = materialize(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "digest")
    canonical_keys = aggregate_by(clustered, ["component"], first=F.min(sort_key))
    return lookup(clustered, canonical_keys, spread_by="doc_id").withColumns(
        {
            "component_id": F.col("first.doc_id"),
            "is_chosen": sort_key.eqNullSafe(F.col("first")),
        }
    )


def _digest() -> Column:
    """Return the MD5 digest of the text, used to distinguish rows with the same id."""
    return F.unhex(F.md5(text_or_empty()))
