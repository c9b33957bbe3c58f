"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last preserve the input columns. Each result is written to shared storage as Parquet and read
back, so losing an executor recomputes at most part of one stage.

Every stage handles nulls in any column, texts of any length, duplicate rows, arbitrarily named
extra columns and empty input, as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworks.llm.corpus import read_corpus
from shelfworks.llm.exact_dedup import drop_exact_duplicates
from shelfworks.llm.packing.sequences import pack_documents
from shelfworks.llm.pii.spans import mask_personal_data
from shelfworks.llm.quality.references import fit_references
from shelfworks.llm.quality.rules import drop_rejected
from shelfworks.llm.queries import load_default_codec, with_checksums
from shelfworks.llm.simhash.dedup import drop_near_duplicates
from shelfworks.sources.scratch import new_scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or match none of the corpus languages."""
    return drop_rejected(docs, fit_references(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``, preserving all rows and nulls."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document segments with their ids and positions in the packed sequences."""
    return with_checksums(pack_documents(docs, load_default_codec()))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Empty input produces an empty result."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
