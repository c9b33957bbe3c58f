"""Entity resolution for author names.

Author lists are split into individual names, normalized for case, whitespace and Unicode form.
Further matching is conservative: Vietnamese names that differ by one accent or letter usually
belong to different people. A name is matched to a higher-ranked one only with supporting evidence:

``shared_book``      both are credited on the same book and are within one edit, ignoring accents;
``dropped_accents``  it has no accents and matches exactly one accented name, ignoring accents;
``typo``             it has a word found in no established name, and is one edit from exactly one.

Each name maps to at most one target, so a typo can't transitively merge two people. A name never
maps to one that co-occurs with it in an author list. Candidates are generated by aggregating over
blocking keys, without pairwise comparisons within a block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.text import listed_names, normal_name, unaccented_name
from shelfworks.model import AUTHOR, AUTHORS, BRIDGE
from shelfworks.operators.components import connected_components
from shelfworks.operators.frames import union_by_name, aggregate_by
from shelfworks.operators.joins import absent, lookup, lookup_distinct
from shelfworks.operators.ordering import number_rows
from shelfworks.plans.warehouse.dimensions import with_names
from shelfworks.sources.scratch import materialize
from shelfworks.sources.store import Store

# Ordered from strongest to weakest.
EVIDENCE_TYPES = ("shared_book", "dropped_accents", "typo")
# Names credited on at least this many books are assumed to be spelled correctly.
MIN_ESTABLISHED_AUTHOR_BOOKS = 2
# A single edit changes too much of a shorter name, so matching it requires a shared book.
MIN_TYPO_ONLY_NAME_LENGTH = 5


def resolve_authors(staged: DataFrame, warehouse: Store) -> DataFrame:
    """Return the resolved person and book count for each (``author_text``, ``name``) pair.

    ``person_name`` is the person's most frequent spelling, and better-supported names get a lower
    ``person_id``. ``evidence`` is one of ``EVIDENCE_TYPES``, or 'same_name' for the canonical name.
    """
    mentions = materialize(_extract_author_mentions(staged, warehouse))
    names = _names(mentions)
    name_ids = names.select("normal", "name_id")
    mentions = materialize(lookup(mentions, name_ids, spread_by="sku").drop("normal"))
    matches = materialize(_select_best_matches(mentions, names))

    # Matches always point to lower IDs, so each component's minimum ID is its canonical name.
    components = connected_components(matches.selectExpr("name_id AS a", "target AS b"))
    variants = materialize(components.toDF("name_id", "root").join(matches, "name_id"))
    spellings = aggregate_by(
        mentions, ["author_text", "name", "name_id"], books=F.count("sku")
    )
    resolved = lookup(spellings, variants, spread_by="author_text").selectExpr(
        "author_text",
        "name",
        "books",
        "coalesce(evidence, 'same_name') AS evidence",
        "coalesce(root, name_id) AS person_id",
    )
    people = names.selectExpr("name_id AS person_id", "spelling AS person_name")
    return lookup(resolved, people, spread_by="author_text")


def _extract_author_mentions(staged: DataFrame, warehouse: Store) -> DataFrame:
    """Return distinct (``sku``, ``author_text``, ``name``) rows with their counts (``uses``)."""
    sources = [
        staged.selectExpr("sku", "ten_tac_gia AS author_name"),
        with_names(warehouse.read(BRIDGE), warehouse, AUTHOR, spread_by="sku"),
        warehouse.read(AUTHORS),
    ]
    author_texts = union_by_name(sources).withColumnRenamed(
        "author_name", "author_text"
    )
    book_authors = aggregate_by(
        author_texts, ["sku", "author_text"], uses=F.count("sku")
    )
    exploded = book_authors.withColumn(
        "name", F.explode(F.array_distinct(listed_names("author_text")))
    )
    return exploded.withColumn("normal", normal_name(F.col("name"))).filter(
        "normal <> ''"
    )


def _names(mentions: DataFrame) -> DataFrame:
    """Rank normalized names, best supported first, and pick each one's most frequent spelling."""
    book_counts = aggregate_by(mentions, ["normal"], books=F.count_distinct("sku"))
    names = aggregate_by(
        aggregate_by(mentions, ["normal", "name"], uses=F.sum("uses")),
        ["normal"],
        uses=F.sum("uses"),
        spelling=F.expr("min(struct(-uses, name)).name"),
    )
    name_stats = names.join(book_counts, "normal").withColumn(
        "bare", unaccented_name(F.col("normal"))
    )
    sort_key = F.expr("struct(normal = bare, -books, -uses, -length(normal), normal)")
    ranked = number_rows(
        name_stats.withColumn("standing", sort_key), ["standing"], "name_id"
    )
    return ranked.drop("standing", "uses")


def _select_best_matches(mentions: DataFrame, names: DataFrame) -> DataFrame:
    """Return the best ``target`` ID and its ``evidence`` for each variant's ``name_id``."""
    rule_matches = (
        _match_by_shared_book(mentions, names),
        _match_by_dropped_accents(names),
        _match_by_typo(names),
    )
    all_matches = union_by_name(
        df.withColumn("rule", F.lit(priority))
        for priority, df in enumerate(rule_matches)
    )
    candidates = materialize(
        aggregate_by(all_matches, ["name_id", "target"], rule=F.min("rule"))
    )

    author_lists = (
        mentions.filter("author_text <> name")
        .select("name_id", "author_text")
        .distinct()
    )
    listed_candidates = lookup(
        author_lists, candidates, spread_by="author_text", how="inner"
    )
    coauthors = listed_candidates.join(
        author_lists.toDF("target", "author_text"), ["target", "author_text"]
    )
    valid_matches = absent(candidates, coauthors.select("name_id", "target"))

    best_matches = aggregate_by(
        valid_matches, ["name_id"], best=F.min(F.struct("rule", "target"))
    )
    evidence = F.lit(list(EVIDENCE_TYPES))[F.col("best.rule")]
    return best_matches.select("name_id", "best.target", evidence.alias("evidence"))


def _match_by_shared_book(mentions: DataFrame, names: DataFrame) -> DataFrame:
    book_authors = mentions.select("sku", "name_id").dropna().distinct()
    multi_name_skus = (
        book_authors.groupBy("sku").count().filter("count > 1").select("sku")
    )
    unaccented = names.select("name_id", "bare")
    candidates = lookup(
        book_authors,
        multi_name_skus,
        unaccented,
        spread_by=F.struct("sku", "name_id"),
        how="inner",
    )
    candidate_hashes = candidates.withColumn(
        "slip", _explode_deletion_hashes(F.col("bare"), shortest=1)
    )
    blocks = materialize(
        candidate_hashes.select(F.xxhash64("sku", "slip").alias("block"), "name_id")
    )
    block_targets = aggregate_by(
        blocks, ["block"], target=F.min("name_id"), names=F.count("*")
    )
    matches = lookup(
        blocks, block_targets.filter("names > 1"), spread_by="name_id", how="inner"
    )
    return matches.filter("target < name_id").select("name_id", "target")


def _match_by_dropped_accents(names: DataFrame) -> DataFrame:
    accented = names.filter("normal <> bare")
    targets = aggregate_by(
        accented, ["bare"], target=F.min("name_id"), names=F.count("*")
    )
    unaccented = names.filter("normal = bare")
    return lookup_distinct(unaccented, targets.filter("names = 1"), "inner").select(
        "name_id", "target"
    )


def _match_by_typo(names: DataFrame) -> DataFrame:
    is_established = F.col("books") >= MIN_ESTABLISHED_AUTHOR_BOOKS
    word = F.explode(F.split("normal", " ")).alias("word")
    known_words = names.filter(is_established).select(word).distinct()
    rare_name_words = names.filter(~is_established).select("name_id", "normal", word)
    candidates = lookup(
        rare_name_words, known_words, spread_by="name_id", how="left_anti"
    )

    deletion_hash = _explode_deletion_hashes(
        F.col("normal"), MIN_TYPO_ONLY_NAME_LENGTH
    ).alias("slip")
    established_hashes = names.filter(is_established).select("name_id", deletion_hash)
    blocks = aggregate_by(
        established_hashes, ["slip"], lowest=F.min("name_id"), highest=F.max("name_id")
    )
    candidate_hashes = (
        candidates.drop("word").distinct().select("name_id", deletion_hash)
    )
    matches = aggregate_by(
        lookup(
            materialize(candidate_hashes),
            materialize(blocks),
            spread_by="name_id",
            how="inner",
        ),
        ["name_id"],
        target=F.min("lowest"),
        highest=F.max("highest"),
    )
    return matches.filter("target = highest AND target < name_id").select(
        "name_id", "target"
    )


def _explode_deletion_hashes(name: Column, shortest: int) -> Column:
    """Emit one row per distinct hash of the name and its single-character deletions.

    Two names share a hash if they differ by one deleted, inserted, substituted or moved character.
    Names with fewer than ``shortest`` characters emit only their own hash.
    """
    length = F.length(name)
    positions = F.sequence(
        F.when(length >= shortest, 1).otherwise(length + 1), length + 1
    )
    hashes = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(name, F.lit(""), pos, 1))
    )
    return F.explode(F.array_distinct(hashes))
