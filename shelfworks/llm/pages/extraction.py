"""Infer per-site templates and use them to extract each page's main text.

A site may have billions of pages, so occurrence vectors are never materialized. Each is reduced to
a hash of its (page, count) entries, using map-side partial aggregation. Only a site's recurring
elements, and the texts that always co-occur with one of them, are collected in a single task. Their
number scales with the site's layouts, not with its articles.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh32_intdigest

from shelfworks.llm.batches import iter_chunk_slices
from shelfworks.llm.corpus import text_or_empty
from shelfworks.llm.pages.markup import ROOT, parse_page
from shelfworks.llm.pages.templates import (
    MIN_PAGES_FOR_FIXED_TEXT,
    Template,
    Token,
    RoleUsage,
    deduce_template,
)
from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.joins import lookup
from shelfworks.sources.scratch import materialize

_TEMPLATE_SCHEMA = (
    "fixed array<bigint>, main bigint, usage array<struct<"
    "role bigint, per_page double, prose double, in_slots double, in_list boolean>>"
)
_OCCURRENCE_SCHEMA = (
    "site bigint, token bigint, role bigint, parent bigint, tag string, furniture boolean,"
    " page bigint, uses bigint, prose bigint"
)


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of each page's ``html``, one block per line.

    HTML entities are decoded, and whitespace within a block is collapsed. Fixed template text is
    removed, as is anything the markup identifies as boilerplate, such as menus and ads.

    Null or empty HTML produces an empty string. A page with no host in its ``url``, or whose site
    has no template, is treated as a single-page site. Duplicate rows get the same text. An existing
    ``text`` column is overwritten, and empty input returns no rows.
    """

    def extract(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for htmls, sites, serialized in batches:
            for chunk in iter_chunk_slices(htmls):
                site_ids = sites[chunk].to_pylist()
                template_by_site = {
                    site: _deserialize_template(value)
                    for site, value in dict(zip(site_ids, serialized[chunk])).items()
                }
                rows = zip(site_ids, htmls[chunk].to_pylist())
                texts = [
                    template_by_site[site].main_text(parse_page(html))
                    for site, html in rows
                ]
                yield pa.array(texts, pa.string())

    keyed = pages.select(_site_id().alias("site"), F.struct("*").alias("row"))
    joined = lookup(keyed, templates, spread_by="row.url")
    text = F.arrow_udf(extract, "string")(text_or_empty("row.html"), "site", "template")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def infer_templates(pages: DataFrame) -> DataFrame:
    """Return a ``site`` id and ``template`` for each ``url`` host that has multiple pages.

    Roles that occur on only one page are omitted, since their usage can be computed from that page.
    """
    site_html = pages.select(_site_id().alias("site"), text_or_empty("html")).dropna(
        subset="site"
    )
    token_stats = aggregate_by(
        _extract_token_occurrences(site_html),
        ["site", "token", "role", "parent", "tag"],
        furniture=F.bool_and("furniture"),
        vector=F.xxhash64(F.sum(F.hash("page", "uses")), F.count("*"), F.sum("uses")),
        pages=F.count("*"),
        uses=F.sum("uses"),
        prose=F.sum("prose"),
    )
    candidates = materialize(token_stats.where("tag IS NOT NULL OR pages > 1"))
    elements = candidates.where("tag IS NOT NULL AND NOT furniture")
    recurring_elements = elements.where("pages > 1")
    recurring_texts = candidates.where(
        F.col("tag").isNull() & (F.col("pages") >= MIN_PAGES_FOR_FIXED_TEXT)
    )
    vectors = materialize(recurring_elements.select("site", "vector").distinct())
    matched_texts = lookup(recurring_texts, vectors, spread_by="token", how="left_semi")
    by_site = aggregate_by(
        elements.unionByName(matched_texts),
        ["site"],
        tokens=F.collect_list(F.when(F.col("pages") > 1, F.struct(*Token._fields))),
        elsewhere=F.expr("sum(IF(pages = 1, prose, 0))"),
    ).where("size(tokens) > 0")
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(_TEMPLATE_SCHEMA)))

    def infer_batch(
        tokens_by_site: pa.Array, non_recurring_prose: pa.Array
    ) -> pa.Array:
        token_lists = (
            [Token(**token) for token in tokens.as_py()] for tokens in tokens_by_site
        )
        templates = map(deduce_template, token_lists, non_recurring_prose.to_pylist())
        return pa.array(
            [_serialize_template(template) for template in templates], arrow_type
        )

    template = F.arrow_udf(infer_batch, _TEMPLATE_SCHEMA)("tokens", "elsewhere").alias(
        "template"
    )
    return materialize(by_site.select("site", template))


def _serialize_template(template: Template) -> tuple:
    usage = sorted((role, *stats) for role, stats in template.usage.items())
    return sorted(template.fixed), template.main, usage


def _deserialize_template(serialized: pa.StructScalar) -> Template:
    if (row := serialized.as_py()) is None:
        return Template()
    usage = {role: RoleUsage(*stats) for role, *stats in map(dict.values, row["usage"])}
    return Template(frozenset(row["fixed"]), usage, row["main"])


def _site_id() -> Column:
    """Return a hash of the URL's host, or null if it has no host."""
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.when(host != "", F.xxhash64(F.lower(host)))


def _extract_token_occurrences(site_html: DataFrame) -> DataFrame:
    """Explode (site, html) rows into one row per distinct token on each page."""
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(_OCCURRENCE_SCHEMA)))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.column(1)):
                pairs = zip(*(column[chunk].to_pylist() for column in batch.columns))
                rows = [
                    (site, *token)
                    for site, html in pairs
                    for token in _iter_page_tokens(html)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    return site_html.mapInArrow(tokenize_batches, _OCCURRENCE_SCHEMA)


def _iter_page_tokens(html: str) -> Iterator[tuple]:
    page = parse_page(html)
    page_hash = xxh32_intdigest(html.encode())
    counts = Counter()
    prose_by_token = Counter()
    prose_by_role = Counter()
    for block in page.blocks:
        counts[block.token, block.role] += 1
        prose_by_token[block.token] += block.prose
        prose_by_role[block.role] += block.prose
    for role, node in page.roles.items():
        yield role, role, *node, page_hash, page.elements[role], prose_by_role[role]
    # Skip text marked as boilerplate, since it is removed whether or not it is fixed.
    for (token, role), count in counts.items():
        if not page.roles[role].furniture:
            yield token, role, None, None, False, page_hash, count, prose_by_token[
                token
            ]
