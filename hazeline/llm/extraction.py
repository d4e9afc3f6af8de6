"""Extract the main text of web pages using wrapper induction over pages from the same host."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    expr,
    greatest,
    lit,
    lower,
    max_by,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from hazeline.functions.sql_text import identifier
from hazeline.llm.batches import ship_library, with_arrow_columns
from hazeline.llm.expressions import text_or_empty
from hazeline.llm.html_blocks import parse_page
from hazeline.llm.linking import materialize_lookup
from hazeline.llm.wrappers import MIN_PAGES, SiteTemplate, layout_signatures
from hazeline.operators.joins import lookup_join
from hazeline.session import materialize

_PAGE_COLUMNS = ["page_id", "url", "host", "html"]
_ROWS_PER_BATCH = 256


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info or port, or an empty string if it has none."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
    return coalesce(lower(regexp_extract(url, pattern, 1)), lit(""))


def extract_main_text(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    cohort_pages: int = 64,
    cohort_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each page's `page_id`, `url` and `text` (the article's blocks, one per line).

    Hosts with more than `cohort_pages` pages or `cohort_bytes` bytes are split by layout, and each
    layout is hash-partitioned into cohorts of at most about that size. A wrapper is induced from
    all pages in a cohort and applied to them. This splits a large host into many small tasks while
    keeping a section with its own layout together, however small. Each page is shuffled only once,
    at the cost of parsing pages of large hosts separately for counting, partitioning and extraction.

    Boilerplate is content shared by a cohort's pages or marked up as a menu, advert, comment or
    similar. If a host has only one page, only the markup is used. Pages without a host are processed
    individually. Null or empty HTML produces empty text. Duplicate rows are kept and get the same
    text, but a task holds only one copy in memory. Other columns are dropped; empty input stays empty.
    """
    ship_library(pages.sparkSession)
    rows = pages.select(
        col(identifier(key)).alias("page_id"),
        col(identifier(url)).alias("url"),
        text_or_empty(html).alias("html"),
        nullif(extract_host(identifier(url)), lit("")).alias("host"),
    ).withColumn("site", xxhash64("host"))
    size = octet_length("html").alias("bytes")
    size_ratio = greatest(F.sum("pages") / cohort_pages, F.sum("bytes") / cohort_bytes)
    n_cohorts = ceil(size_ratio).alias("cohorts")
    page_count = lit(1).alias("pages")
    sites = rows.select("site", page_count, size).groupBy("site").agg(n_cohorts)
    large_sites = materialize(
        sites.filter("cohorts > 1").select("site", lit(True).alias("large"))
    )
    flagged = lookup_join(rows, large_sites, ["site"])

    content_hash = xxhash64("html").alias("content")
    layouts = materialize(
        _with_layout(flagged.filter("large"), ["site", size, content_hash])
        .groupBy("site", "layout", "signatures")
        .agg(
            count("*").alias("pages"),
            F.sum("bytes").alias("bytes"),
            count_distinct("content").alias("contents"),
        )
    )
    with_layout = _with_layout(flagged, [*_PAGE_COLUMNS, "site"]).drop("signatures")
    with_cohort = lookup_join(
        with_layout, _assign_layout_families(layouts, n_cohorts), ["site", "layout"]
    ).withColumn("cohort", pmod(xxhash64(*_PAGE_COLUMNS), col("cohorts")))
    schema = rows.select(
        "page_id", "url", lit(None).cast("string").alias("text")
    ).schema
    return with_cohort.groupBy("site", "family", "cohort").applyInArrow(
        _extract_cohort_text, schema
    )


def _with_layout(pages: DataFrame, keep: list[Column | str]) -> DataFrame:
    """Add `signatures` and its last element as `layout`. Both are constant except on large hosts."""

    def compute_signatures(htmls: pa.Array) -> list:
        return [[layout_signatures(parse_page(html)) for html in htmls.to_pylist()]]

    html = expr("IF(large AND host IS NOT NULL, html, '')")
    with_signatures = with_arrow_columns(
        pages, html, compute_signatures, "signatures array<long>", keep
    )
    return with_signatures.withColumn("layout", element_at("signatures", -1))


def _assign_layout_families(layouts: DataFrame, n_cohorts: Column) -> DataFrame:
    """Map each `site` and `layout` to its `family` and that family's number of `cohorts`.

    A layout with enough distinct pages forms its own family. Any other joins the most common family
    among those with the deepest matching signature, so that one unusual block cannot isolate a page.
    """
    join_keys = ["site", "depth", "signature"]
    levels = layouts.selectExpr("*", "posexplode(signatures) AS (depth, signature)")
    top_layouts = levels.groupBy(join_keys).agg(
        F.max(struct("contents", "layout")).alias("leader")
    )
    eligible = top_layouts.filter(f"depth = 0 OR leader.contents >= {MIN_PAGES}")
    members = materialize(
        lookup_join(levels, eligible, join_keys, "inner")
        .groupBy("site", "layout", "pages", "bytes")
        .agg(max_by("leader.layout", "depth").alias("family"))
    )
    with_counts = lookup_join(
        members, members.groupBy("site", "family").agg(n_cohorts), ["site", "family"]
    )
    return materialize_lookup(with_counts.select("site", "layout", "family", "cohorts"))


def _extract_cohort_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cohort = _deduplicate_pages(batches).sort_by("html")
    trees = [parse_page(html) for html in cohort["html"].to_pylist()]
    if cohort["host"].null_count:
        texts = [SiteTemplate([tree]).main_text(tree) for tree in trees]
    else:
        texts = list(map(SiteTemplate(trees).main_text, trees))
    extracted = cohort.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
    end_offsets = cohort["copies"].to_numpy().cumsum()
    for start in range(0, end_offsets[-1], _ROWS_PER_BATCH):
        indices = np.arange(start, min(start + _ROWS_PER_BATCH, end_offsets[-1]))
        yield from extracted.take(
            np.searchsorted(end_offsets, indices, side="right")
        ).to_batches()


def _deduplicate_pages(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Deduplicate rows and count their `copies`, since duplicates always hash to the same cohort."""
    deduplicated = None
    for batch in batches:
        rows = (
            pa.table(batch)
            .select(_PAGE_COLUMNS)
            .append_column("copies", pa.repeat(1, len(batch)))
        )
        rows = rows if deduplicated is None else pa.concat_tables([deduplicated, rows])
        counts = rows.group_by(_PAGE_COLUMNS, use_threads=False).aggregate(
            [("copies", "sum")]
        )
        deduplicated = pa.table(
            counts.select([*_PAGE_COLUMNS, "copies_sum"]).columns, schema=rows.schema
        )
    return deduplicated
