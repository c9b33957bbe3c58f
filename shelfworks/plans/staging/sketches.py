"""Single-pass approximate staging statistics. Only fixed-size sketches are shuffled, never rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.numbers import is_valid_price
from shelfworks.operators.frames import union_by_name, aggregate_by

COUNTED_COLUMNS = ("sku", "ten_tac_gia", "ten_ncc", "ten_nxb")
KEY_COLUMNS = (*COUNTED_COLUMNS, "the_loai")
PERCENTILES = (5, 25, 50, 75, 95)

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Enough counters to keep the error in a frequent value's count below 0.1% of the total rows.
_NUM_COUNTERS = 3_000
_HOT_KEY_MIN_SHARE = 0.0075
# Each scan task emits its own sketches. Merge them in buckets to avoid a single-task bottleneck.
_NUM_MERGE_BUCKETS = 256


def estimate_member_counts(staging_df: DataFrame) -> DataFrame:
    """Estimate distinct non-null counts for ``COUNTED_COLUMNS``, per category and overall."""
    # Hash the values first because the sketch ignores empty strings.
    sketch_template = "hll_sketch_agg(IF({0} IS NULL, NULL, xxhash64({0})), {1})"
    buckets_df = aggregate_by(
        _with_merge_bucket(staging_df),
        ["the_loai", "lot"],
        row_count=F.count("*"),
        **{
            name: F.expr(sketch_template.format(name, _REGISTER_BITS))
            for name in COUNTED_COLUMNS
        },
    )
    merge_exprs = {name: F.hll_union_agg(name) for name in COUNTED_COLUMNS}
    row_count = F.zeroifnull(F.sum("row_count"))
    scopes_df = union_by_name(
        aggregate_by(
            buckets_df,
            group_keys,
            scope=F.lit(scope),
            row_count=row_count,
            **merge_exprs,
        )
        for scope, group_keys in {"category": ["the_loai"], "all": []}.items()
    )
    sketches_df = scopes_df.unpivot(
        ["scope", "the_loai", "row_count"], None, "column_name", "sketch"
    )
    estimate = F.hll_sketch_estimate("sketch").alias("estimate")
    return sketches_df.select("scope", "the_loai", "column_name", "row_count", estimate)


def estimate_price_quantiles(staging_df: DataFrame) -> DataFrame:
    """Estimate selling price ``PERCENTILES`` per category. Each result is an observed price."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles_df = aggregate_by(
        staging_df.filter(is_valid_price(F.col("gia_moi"))),
        ["the_loai"],
        row_count=F.count("*"),
        prices=F.percentile_approx("gia_moi", probabilities, _QUANTILE_ACCURACY),
    )
    exploded_prices = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "prices")
    ).alias("pct", "price")
    return quantiles_df.select("*", exploded_prices).select(
        "the_loai", "pct", "row_count", "price"
    )


def estimate_hot_keys(staging_df: DataFrame) -> DataFrame:
    """Find all ``KEY_COLUMNS`` values that occur in at least 1% of rows, and none below 0.5%."""
    # At most this many values can reach the threshold, so the top-k list includes them all.
    max_hot_keys = int(1 / _HOT_KEY_MIN_SHARE) + 1
    sketch_template = f"approx_top_k_accumulate({{}}, {_NUM_COUNTERS})"
    top_k_template = f"approx_top_k_estimate(approx_top_k_combine({{}}, {_NUM_COUNTERS}), {max_hot_keys})"
    buckets_df = aggregate_by(
        _with_merge_bucket(staging_df),
        ["lot"],
        rows=F.count("*"),
        **{name: F.expr(sketch_template.format(name)) for name in KEY_COLUMNS},
    )
    # Group by a constant so empty input yields no rows; a global aggregate fails with no sketches.
    top_k_df = aggregate_by(
        buckets_df,
        [F.lit(True).alias("all")],
        total_rows=F.sum("rows"),
        **{name: F.expr(top_k_template.format(name)) for name in KEY_COLUMNS},
    )
    candidates_df = top_k_df.unpivot(
        "total_rows", KEY_COLUMNS, "column_name", "top"
    ).select(
        "column_name",
        F.inline("top").alias("key_value", "estimated_rows"),
        "total_rows",
    )
    return candidates_df.filter(
        f"key_value IS NOT NULL AND estimated_rows >= {_HOT_KEY_MIN_SHARE} * total_rows"
    )


def _with_merge_bucket(staging_df: DataFrame) -> DataFrame:
    return staging_df.select(*KEY_COLUMNS).withColumn(
        "lot", F.spark_partition_id() % _NUM_MERGE_BUCKETS
    )
