"""Extract articles from web pages using a wrapper inferred from all pages of the same host.

Wrapper inference does not shuffle pages. Each task aligns the pages that it reads, and the partial
wrappers of a host are merged in a salted two-stage aggregation, so a host that dominates the crawl
does not cause skew. Wrappers stay in a table and are joined back to the pages.

If a host's wrapper was pruned to fit the size limit, its pages are read a second time, and each gets
a page-level wrapper with host-wide counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get_json_object,
    length,
    lower,
    regexp_extract,
    spark_partition_id,
)

from wardline.llm.html_parts import Part
from wardline.llm.main_text import Site
from wardline.llm.part_counts import count_parts, build_page_wrapper, page_key
from wardline.llm.texts import (
    Batches,
    map_batches,
    spread,
    iter_text_slices,
    text_or_empty,
)
from wardline.llm.wrappers import (
    PRUNED_PATH,
    from_json,
    generalize_wrapper,
    page_expression,
    prune_wrapper,
    to_json,
)
from wardline.operators.joins import skew_join
from wardline.operators.sizes import get_shuffle_partitions
from wardline.storage import materialize

HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
MAX_WRAPPER_PARTS = 1000
PRUNE_INTERVAL = 16
# A task flushes its wrappers once it has buffered this many.
MAX_HOSTS_IN_MEMORY = 256


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a JSON ``wrapper`` for each ``host``. Pages without a host are grouped under the empty string."""
    schema = "host string, text string"
    align_pages = partial(_align_by_host, read=page_expression)
    merge = partial(_align_by_host, read=from_json)
    wrappers = map_batches(
        spread(pages.select(_extract_host(), text_or_empty("html").alias("text"))),
        align_pages,
        schema,
    )
    wrappers = wrappers.withColumn(
        "salt", spark_partition_id() % math.isqrt(get_shuffle_partitions(pages))
    )
    for keys in (["host", "salt"], ["host"]):
        wrappers = map_batches(
            wrappers.repartition(*keys).sortWithinPartitions("host", "text"),
            merge,
            schema,
        )
    return materialize(wrappers.toDF("host", "wrapper"))


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages with no article or null html get empty text. If a host has no wrapper, each
    of its pages serves as its own wrapper. Duplicate rows and null ids are preserved.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    columns = (
        col("page_id").cast("long"),
        col("url").cast("string"),
        _extract_host(),
        text_or_empty("html").alias("text"),
    )
    with_host = pages.select(*columns)
    joined = spread(with_host)
    pruned_hosts = wrappers.filter(
        get_json_object("wrapper", PRUNED_PATH) == "true"
    ).select("host")
    if not pruned_hosts.isEmpty():
        counts = count_parts(
            skew_join(with_host, materialize(pruned_hosts), "host", "semi")
        )
        joined = skew_join(joined.select("*", page_key()), counts, "page", "left")
    joined = skew_join(
        joined,
        wrappers.select("host", "wrapper"),
        "host",
        "left",
        sample_from=with_host,
    )
    articles = map_batches(
        joined, _extract_article_batches, "page_id long, url string, text string"
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def _extract_host() -> Column:
    return lower(regexp_extract(text_or_empty("url"), HOST_PATTERN, 1)).alias("host")


def _align_by_host(batches: Batches, read: Callable[[str], Part]) -> Batches:
    """Parse each text with ``read`` and merge the expressions by host. Input sorted by host yields one row per host."""
    wrappers: dict[str, Part] = {}
    for batch, texts in iter_text_slices(batches):
        for host, text in zip(batch["host"].to_pylist(), texts, strict=True):
            expression = read(text)
            if host in wrappers:
                generalize_wrapper(wrappers[host], expression)
                if expression.pages > 1 or wrappers[host].pages % PRUNE_INTERVAL == 0:
                    prune_wrapper(wrappers[host], MAX_WRAPPER_PARTS)
                continue
            if len(wrappers) == MAX_HOSTS_IN_MEMORY:
                yield from _flush_wrappers(wrappers)
            prune_wrapper(expression, MAX_WRAPPER_PARTS)
            wrappers[host] = expression
    yield from _flush_wrappers(wrappers)


def _flush_wrappers(wrappers: dict[str, Part]) -> Iterator[pa.RecordBatch]:
    for wrapper in wrappers.values():
        prune_wrapper(wrapper, MAX_WRAPPER_PARTS)
    if wrappers:
        yield pa.record_batch(
            {"host": list(wrappers), "text": list(map(to_json, wrappers.values()))}
        )
    wrappers.clear()


def _extract_article_batches(batches: Batches) -> Batches:
    load_site = lru_cache(maxsize=MAX_HOSTS_IN_MEMORY)(
        lambda wrapper_json: Site(from_json(wrapper_json))
    )
    for batch, htmls in iter_text_slices(batches):
        articles = []
        batch_counts = (
            batch["counts"].to_pylist()
            if "counts" in batch.column_names
            else [None] * len(htmls)
        )
        for html, wrapper_json, counts in zip(
            htmls, batch["wrapper"].to_pylist(), batch_counts, strict=True
        ):
            page = page_expression(html)
            site = load_site(wrapper_json) if wrapper_json else Site(page)
            page_wrapper = build_page_wrapper(page, counts) if counts else None
            # Prefer the site wrapper if it covers more pages, as one from an earlier, larger crawl does.
            articles.append(
                site.main_text(
                    page,
                    (
                        page_wrapper
                        if page_wrapper and page_wrapper.pages >= site.wrapper.pages
                        else None
                    ),
                )
            )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": articles}
        )
