"""Detect editions, relistings and near-duplicate titles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.text import normal_name, words
from shelfworks.operators.components import connected_components, build_star_edges
from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.joins import lookup
from shelfworks.operators.set_similarity import find_similar_pairs
from shelfworks.sources.scratch import materialize

TITLE_SIMILARITY_THRESHOLD = Fraction(7, 10)


def cluster_editions(staged: DataFrame) -> DataFrame:
    """Cluster SKUs transitively linked by crawled rows with the same normalized title and author."""
    listings = (
        staged.filter("sku <> ''").select("sku", "ten_sach", "ten_tac_gia").distinct()
    )
    title = normal_name(F.col("ten_sach"))
    author = normal_name(F.col("ten_tac_gia"))
    match_keys = materialize(
        listings.select("sku", title.alias("title"), author.alias("author"))
    )

    edges = build_star_edges(
        match_keys.filter("title <> '' AND author <> ''"), ["title", "author"], "sku"
    )
    components = connected_components(edges).toDF("sku", "component")
    skus = match_keys.select("sku").distinct().join(components, "sku", "left")
    cluster_members = materialize(
        skus.selectExpr("sku", "coalesce(component, sku) AS cluster_sku")
    )
    cluster_sizes = aggregate_by(
        cluster_members, ["cluster_sku"], cluster_size=F.count("*")
    )
    return lookup(cluster_members, cluster_sizes, spread_by="sku")


def find_similar_titles(
    books: DataFrame, threshold: Fraction = TITLE_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return book pairs whose title tokens have a Jaccard similarity of at least ``threshold``."""
    title_tokens = books.select(
        F.col("sku").alias("id"), words("ten_sach").alias("items")
    )
    return find_similar_pairs(title_tokens, threshold).toDF(
        "sku_a", "sku_b", "similarity"
    )
