"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe, sample_folder

VOCABULARIES = {
    "en": (
        "the of and to in is that with for was house river morning through window children"
        " walking bright weather thought village quickly garden between another evening"
    ),
    "de": (
        "der die und das nicht mit sich auf für ist straße mädchen frühstück zwischen schnell"
        " wirklich gestern zeitung würde häuser vielleicht schreiben brücke gemütlich"
    ),
    "ru": "и в не на что дом река утро через окно дети яркий погода деревня быстро сад вечер",
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "row record digest value name length place repeats repeat fingerprint component site fixed main"
    " first label votes Score kept spans ids decoded n_words words lang_pred start offset _part"
).split()


def prose(n_words: int, seed: object = 0, lang: str = "en") -> str:
    """Generate sentences from a language's vocabulary, sampling earlier words more often."""
    rng = random.Random(str(seed))
    vocabulary = VOCABULARIES[lang].split()
    weights = [1 / (rank + 5) for rank in range(len(vocabulary))]
    sampled_words = rng.choices(vocabulary, weights, k=n_words)
    sentences = (
        " ".join(sampled_words[start : start + 12]) for start in range(0, n_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


LONG_TEXT = prose(200_000, "long")

# Null, empty, blank and very long texts; a duplicate row; one ID with two texts; null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, LONG_TEXT),
    (5, prose(40, 5)),
    (5, prose(40, 5)),
    (6, prose(40, 6)),
    (6, prose(40, 7)),
    (None, prose(40, 8)),
    (None, None),
    (-7, "Ünïcödé 日本語 📕 \x00 a\u0301 \u00a0 ΟΔΟΣ"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return make_dataframe(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMN_NAMES`` columns and a map column with a dot in its name."""
    conflicting_df = df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )
    return conflicting_df.withColumn("a.b", F.lit(None).cast("map<string, int>"))


def read_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{sample_folder(scale)}/{table_name}.parquet").to_pylist()
