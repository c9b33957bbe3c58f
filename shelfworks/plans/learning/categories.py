"""Predict a book's category from its title and description.

The model is complement naive Bayes, which handles class imbalance well; see Rennie et al.,
"Tackling the Poor Assumptions of Naive Bayes Text Classifiers" (2003). It is stored as a table with
one row per word, so it scales to any vocabulary size and number of categories.

Frequent words account for most tokens and have weights for nearly every category. Their weights
are broadcast and joined only in the scoring task. Only the weights of rarer words are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.text import words
from shelfworks.operators.frames import (
    union_by_name,
    aggregate_by,
    repartition_if_small,
)
from shelfworks.operators.joins import absent, lookup, lookup_distinct
from shelfworks.operators.ordering import number_rows
from shelfworks.sources.scratch import materialize

# Store weights as fixed-point integers so that their sums don't depend on partitioning.
_FIXED_POINT_SCALE = 1_000_000

# Budgets for the broadcast weights and for the (book, label) scores each task aggregates in memory.
# These settings don't affect the predictions.
BROADCAST_BYTES = 16 * 2**20
SCORES_PER_TASK = 500_000

_WORD_BYTES, _WEIGHT_BYTES = 128, 8


def suggest_categories(training_books: DataFrame, new_books: DataFrame) -> DataFrame:
    """Add ``suggested_category`` and ``confidence`` to new books, or nulls without training data.

    Books must be unique by ``sku``. The features are the tokens of ``ten_sach`` and ``mo_ta``, and
    the training label is ``ten_the_loai``. Ties go to the first label in code point order.
    """
    labelled = training_books.filter("ten_the_loai <> ''").withColumnRenamed(
        "ten_the_loai", "label"
    )
    tokens = _tokenize_books(repartition_if_small(labelled), "label")
    word_counts = materialize(aggregate_by(tokens, ["word", "label"], n=F.count("*")))
    labels = _build_label_index(word_counts)
    num_labels = labels.count()
    common_weights, rare_weights = _split(_train_model(word_counts, labels), num_labels)

    new_books = materialize(new_books)
    matched_tokens = lookup(
        _tokenize_books(repartition_if_small(new_books), "sku"),
        rare_weights,
        spread_by="sku",
        how="inner",
    )
    shuffle_partitions = int(
        new_books.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions, new_books.count() * num_labels // SCORES_PER_TASK
    )
    scores = _score_books(
        matched_tokens.repartition(num_partitions, "sku"), common_weights
    )
    return lookup_distinct(new_books, materialize(_select_best_label(scores, labels)))


def _tokenize_books(books: DataFrame, key_column: str) -> DataFrame:
    """Return one row per token, adding an empty token so books without text have a feature."""
    tokens = F.array_append(words(F.concat_ws(" ", "ten_sach", "mo_ta")), "")
    return books.select(key_column, F.explode(tokens).alias("word"))


def _build_label_index(word_counts: DataFrame) -> DataFrame:
    """Return each ``label`` with its ``base`` weight and its index in the model (``number``)."""
    vocab_size, total_tokens = word_counts.agg(
        F.count_distinct("word"), F.zeroifnull(F.sum("n"))
    ).first()
    base_weight = F.round(
        _FIXED_POINT_SCALE * F.log(total_tokens + vocab_size - F.sum("n"))
    ).cast("long")
    indexed = number_rows(
        aggregate_by(word_counts, ["label"], base=base_weight), ["label"], "number"
    )
    return indexed.selectExpr("label", "base", "int(number) AS number")


def _train_model(word_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ``word`` with the indices (``numbers``) and weights (``gains``) of its labels.

    Each token adds its negative log-likelihood under all other labels to a label's score. This is
    the label's base weight, plus the word's gain if it occurs with that label, plus a term that is
    constant across labels.
    """
    indexed = lookup(word_counts, labels.drop("base"), spread_by="word")
    by_word = aggregate_by(
        indexed,
        ["word"],
        total=F.sum("n"),
        labels=F.collect_list(F.struct("number", "n")),
    )
    gain_sql = (
        f"int(round({_FIXED_POINT_SCALE} * ln((total + 1) / (total - it.n + 1))))"
    )
    gains_sql = f"transform(labels, it -> {gain_sql}) AS gains"
    return materialize(
        by_word.selectExpr("word", "total", "labels.number AS numbers", gains_sql)
    )


def _split(model: DataFrame, num_labels: int) -> tuple[DataFrame, DataFrame]:
    """Return the most frequent words that fit a broadcast, and the model without their weights."""
    max_broadcast_words = BROADCAST_BYTES // (_WORD_BYTES + num_labels * _WEIGHT_BYTES)
    common_weights = materialize(
        model.orderBy(F.desc("total"), "word").limit(max_broadcast_words)
    )
    common_words = common_weights.select("word")
    return common_weights, materialize(
        union_by_name([absent(model.drop("total"), common_words), common_words])
    )


def _score_books(matched_tokens: DataFrame, common_weights: DataFrame) -> DataFrame:
    """Compute each book's in-vocabulary token count (``length``) and total ``gain`` per label."""
    with_length = matched_tokens.selectExpr(
        "*", "count(*) OVER (PARTITION BY sku) AS length"
    )
    broadcast_weights = common_weights.selectExpr(
        "word", "numbers AS common_numbers", "gains AS common_gains"
    )
    weighted = with_length.join(
        F.broadcast(broadcast_weights), "word", "left"
    ).selectExpr(
        "sku",
        "length",
        "coalesce(gains, common_gains) AS gains",
        "posexplode(coalesce(numbers, common_numbers)) AS (place, number)",
    )
    total_gain = F.expr("sum(gains[place])")
    return aggregate_by(
        weighted, ["sku", "number"], length=F.max("length"), gain=total_gain
    )


def _select_best_label(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Select the highest-scoring label for each book.

    Each book already has a score for every label, so the labels are small enough to broadcast.
    """
    labelled_scores = scores.join(F.broadcast(labels), "number")
    sorted_labels = F.expr(
        "sort_array(collect_list(struct(-(length * base + gain) AS loss, label)))"
    )
    ranked = aggregate_by(labelled_scores, ["sku"], labels=sorted_labels)
    softmax_denominator = f"aggregate(labels, 0D, (sum, it) -> sum + exp((labels[0].loss - it.loss) / {_FIXED_POINT_SCALE}))"
    return ranked.selectExpr(
        "sku",
        "labels[0].label AS suggested_category",
        f"round(1 / {softmax_denominator}, 6) AS confidence",
    )
