"""A linear classifier trained on weak labels, which also learns abusive terms no voter covers.

Votes are aggregated over all documents. Lexicons and weights are fitted on samples of configurable
size, and scoring requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from shelfworks.llm.batches import Fields, map_text_batches
from shelfworks.llm.corpus import (
    in_hash_sample,
    sample_labels,
    text_or_empty,
    flatten_struct,
)
from shelfworks.llm.ragged import from_list_array, to_list_array
from shelfworks.llm.toxicity.label_model import LabelModel, fit_label_model
from shelfworks.llm.toxicity.mining import mine_lexicons, find_discriminative_terms
from shelfworks.llm.toxicity.terms import count_terms, compute_term_counts
from shelfworks.llm.toxicity.voters import DEFAULT_VOTERS, Voters
from shelfworks.operators.frames import cached, aggregate_by
from shelfworks.sources.scratch import materialize, scratch_scope

MAX_LABELLED = 20_000
MAX_EXAMPLES = 40_000

_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier's terms, weights and intercept, with its training voters and label model."""

    terms: list[str]
    weights: np.ndarray
    intercept: float
    voters: Voters
    label_model: LabelModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters = DEFAULT_VOTERS,
    max_labelled: int = MAX_LABELLED,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a toxicity model. ``labels`` has at most one ``label`` per document and may be empty.

    Up to ``max_labelled`` labels, sampled by id hash, are used to mine extra lexicons and anchor
    the label model. The classifier is trained only on the label model's posteriors, for a hash
    sample of about ``max_examples`` documents. Both samples are deduplicated by text.
    """
    with scratch_scope(docs.sparkSession):
        texts_df = docs.select("doc_id", text_or_empty().alias("text"))
        texts_df = texts_df.join(sample_labels(labels, max_labelled), "doc_id", "left")

        labelled_df = aggregate_by(
            texts_df.dropna(subset="label"), ["text"], label=F.round(F.avg("label"))
        )
        mined_lexicons = mine_lexicons(materialize(labelled_df))
        voters = Voters({**voters.lexicons, **mined_lexicons}, voters.patterns)

        votes = voters.votes(F.col("text")).alias("votes")
        counts_df = texts_df.select(votes, "label").groupBy("votes", "label").count()
        counts_pdf = counts_df.toArrow().to_pandas().sort_values(["votes", "label"])
        columns = (counts_pdf[name].to_numpy() for name in ("votes", "count", "label"))
        label_model = fit_label_model(*columns, len(voters.names))

        sample_fraction = max_examples / max(int(counts_pdf["count"].sum()), 1)
        sample_df = (
            texts_df.select("text")
            .where(in_hash_sample("text", sample_fraction))
            .distinct()
        )
        examples = materialize(
            sample_df.withColumn("label", _predict_posterior(label_model, votes))
        )
        return ToxicityModel(
            *_fit_logistic_regression(examples, voters), voters, label_model
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that ``text`` is toxic.

    Null or empty texts are scored as having no known terms, and identical texts get the same
    score. An existing ``score`` column is replaced. Empty input returns no rows.
    """
    vocabulary = pa.array(model.terms, pa.string())
    weights = model.weights
    intercept = model.intercept

    def score_batch(texts: pa.Array) -> Fields:
        _, text_indices, term_ids, counts = compute_term_counts(texts, vocabulary)
        margin = intercept + np.bincount(
            text_indices, weights[term_ids] * _log_scale_counts(counts), len(texts)
        )
        return {"score": np.exp(-np.logaddexp(0, -margin))}

    return flatten_struct(
        docs, map_text_batches(text_or_empty(), score_batch, "score double")
    )


def _predict_posterior(model: LabelModel, votes: Column) -> Column:
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(model.posterior(batch.to_numpy())) for batch in batches)

    return F.arrow_udf(predict_batches, "double")(votes)


def _fit_logistic_regression(
    examples: DataFrame, voters: Voters
) -> tuple[list[str], np.ndarray, float]:
    """Fit logistic regression on soft labels, using each text as a weighted row in both classes.

    The L1 penalty selects features from the terms associated with toxic texts and the terms in
    the voters' lexicons.
    """
    num_rows, toxic_weight = examples.selectExpr(
        "count(*)", "coalesce(sum(label), 0)"
    ).first()
    lexicon_terms = (term for lexicon in voters.lexicons.values() for term in lexicon)
    terms = list(
        dict.fromkeys(
            [
                *find_discriminative_terms(examples, min_precision=0.5).terms,
                *lexicon_terms,
            ]
        )
    )
    if not terms or not 0 < toxic_weight < num_rows:
        return (
            [],
            np.empty(0),
            math.log((toxic_weight + 0.5) / (num_rows - toxic_weight + 1)),
        )

    term_counts_df = examples.select(
        count_terms(F.col("text"), terms).alias("found"), "label"
    )
    # Most texts contain none of the terms, so they aggregate into a single row.
    grouped_df = aggregate_by(
        term_counts_df, ["found"], toxic=F.sum("label"), texts=F.count("*")
    )
    unpivot_expr = (
        "stack(2, 1D, toxic, 0D, greatest(texts - toxic, 0D)) AS (label, weight)"
    )
    repartitioned_df = grouped_df.repartition(math.ceil(num_rows / _EXAMPLES_PER_TASK))

    features_df = _vectorize_examples(
        repartitioned_df.selectExpr("found.*", unpivot_expr), len(terms)
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=0.3 / num_rows,
        elasticNetParam=0.5,
        standardization=False,
    )
    with cached(features_df) as training_df:
        model = estimator.setMaxIter(60).setTol(1e-5).fit(training_df)
    weights = model.coefficients.toArray()
    nonzero_indices = np.flatnonzero(weights)
    return (
        [terms[index] for index in nonzero_indices],
        weights[nonzero_indices],
        model.intercept,
    )


def _vectorize_examples(examples: DataFrame, num_features: int) -> DataFrame:
    """Convert (terms, counts, label, weight) rows to sparse (features, label, weight) rows."""
    schema = StructType(
        [StructField("features", VectorUDT()), *examples.schema.fields[2:]]
    )
    vector_fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for term_ids, counts, *other_columns in (batch.columns for batch in batches):
            flat_counts, bounds = from_list_array(counts)
            is_dense = np.zeros(len(term_ids), np.int8)
            sizes = np.full(len(term_ids), num_features, np.int32)
            arrays = [
                is_dense,
                sizes,
                term_ids,
                to_list_array(_log_scale_counts(flat_counts).astype(float), bounds),
            ]
            typed_arrays = [
                pa.array(array).cast(field.type)
                for array, field in zip(arrays, vector_fields)
            ]
            vectors = pa.StructArray.from_arrays(typed_arrays, fields=vector_fields)
            yield pa.record_batch([vectors, *other_columns], schema.names)

    return examples.mapInArrow(vectorize_batches, schema)


def _log_scale_counts(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each term count as its log-scaled feature value."""
    return np.frexp(counts)[1]
