"""Estimate a book's list price from its attributes."""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.numbers import is_valid_price
from shelfworks.functions.text import normalize_whitespace
from shelfworks.operators.frames import repartition_if_small
from shelfworks.plans.reports.catalog import with_physical_attributes
from shelfworks.sources.scratch import materialize, scratch_scope

# Out-of-range values are assumed to be parsing errors and treated as missing.
PLAUSIBLE_RANGES = {
    "so_trang": (4, 10_000),
    "weight_g": (10, 20_000),
    "height_cm": (5, 100),
    "width_cm": (5, 100),
    "depth_cm": (0.1, 30),
    "pub_year": (1900, 2100),
}
CATEGORICAL_COLUMNS = ("hinh_thuc", "the_loai", "ten_nxb")

_NUM_HASH_FEATURES = 1_024
_OUTLIER_ERROR_FACTOR = 3


def estimate_prices(training_books: DataFrame, new_books: DataFrame) -> DataFrame:
    """Add ``estimated_price`` to new books, or null if no training book has a valid list price.

    Regresses log price on the log-transformed numeric attributes and ``CATEGORICAL_COLUMNS`` using
    the single-pass normal equation solver. The model is then refit without outliers, such as books
    priced in thousands. Estimates are clamped to the price range of the remaining training data.
    """
    regression = LinearRegression(solver="normal", regParam=0.001)
    with scratch_scope(training_books.sparkSession):
        priced_books = _with_features(
            training_books.filter(is_valid_price(F.col("gia_cu")))
        )
        training_data = materialize(
            priced_books.select("features", F.log("gia_cu").alias("label"))
        )
        if training_data.isEmpty():
            return new_books.withColumn("estimated_price", F.lit(None).cast("double"))

        initial_model = regression.fit(training_data)
        abs_error = F.abs(F.col("label") - F.col("prediction"))
        outlier_threshold = (
            _OUTLIER_ERROR_FACTOR * initial_model.summary.rootMeanSquaredError
        )
        inliers = (
            initial_model.transform(training_data)
            .filter(abs_error <= outlier_threshold)
            .drop("prediction")
        )
        model = regression.fit(inliers)
        min_log_price, max_log_price = inliers.agg(
            F.min("label"), F.max("label")
        ).first()

    # Round predictions because their last digits depend on floating-point summation order.
    log_price = F.least(
        F.greatest(F.round("prediction", 5), F.lit(min_log_price)), F.lit(max_log_price)
    )
    predictions = model.transform(_with_features(new_books))
    return predictions.select(
        *new_books.columns, F.exp(log_price).alias("estimated_price")
    )


def _with_features(books: DataFrame) -> DataFrame:
    """Add a ``features`` vector of numeric and hashed categorical features.

    Each numeric attribute contributes its logarithm (0 if missing) and a missing-value indicator.
    """
    numeric_features = {}
    for name, (low, high) in PLAUSIBLE_RANGES.items():
        in_range = f"{name} BETWEEN {low} AND {high}"
        numeric_features[f"log_{name}"] = F.expr(
            f"IF({in_range}, ln({name} / {low}), 0)"
        )
        numeric_features[f"no_{name}"] = F.expr(f"IF({in_range}, 0, 1)")
    categorical_features = {
        f"{name}_key": normalize_whitespace(F.lower(name))
        for name in CATEGORICAL_COLUMNS
    }
    enriched = with_physical_attributes(repartition_if_small(books)).withColumns(
        {**numeric_features, **categorical_features}
    )
    hasher = FeatureHasher(
        inputCols=list(categorical_features),
        outputCol="names",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "names"], outputCol="features"
    )
    return assembler.transform(hasher.transform(enriched))
