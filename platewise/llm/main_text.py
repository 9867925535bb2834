"""Extract the main text of web pages using a wrapper (page template) inferred from all pages of the same host.

The first pass hashes each page's structure, its *shape*, and merges pages of the same shape into one wrapper map-side.
Wrappers are then aligned in a tree aggregation, so that a skewed host, such as one with a third of all pages, is spread
over many tasks. The second pass matches each page against its host's wrapper. No HTML is shuffled unless the wrappers
are too large to broadcast.

Every page is used, regardless of size. An element whose name occurs on only one page of the host, such as a heading's
anchor, cannot be aligned. All evidence about it is on that page and is available to the second pass, so the host's
wrapper omits it and does not grow with such names.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm import wrappers
from platewise.llm.article_slots import extract_article_text
from platewise.llm.batches import map_rows
from platewise.llm.documents import coalesce_to_empty
from platewise.llm.page_tree import parse_page
from platewise.llm.shuffles import LookupTable
from platewise.llm.wrappers import Part
from platewise.session import materialize

# Number of groups per host at each level of the tree aggregation.
_LEVELS = (256, 1)

_MAX_PENDING_PARTS = 100_000
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"
_WRAPPER_SCHEMA = "host string, shape bigint, pages bigint, wrapper string"


def _with_host(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    host = F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))
    return pages.select(
        F.col("page_id").cast("bigint"),
        url,
        host.alias("host"),
        coalesce_to_empty("html"),
    )


def _size(wrapper: Part) -> int:
    return sum(1 for _ in wrapper.walk())


def _structure_hash(wrapper: Part) -> int:
    """Hash a wrapper's structure, ignoring its text content."""
    structure = [
        (*part.label, len(part.parts), part.optional, part.repeated, part.continues)
        for part in wrapper.walk()
    ]
    return int.from_bytes(
        hashlib.blake2b(repr(structure).encode(), digest_size=8).digest(), signed=True
    )


def _merge_wrappers_by_shape(
    pages: Iterator[tuple[str, str]],
) -> Iterator[tuple[Any, ...]]:
    pending: dict[tuple[str, int], tuple[int, Part]] = {}
    num_pending_parts = 0

    def flush() -> Iterator[tuple[Any, ...]]:
        while pending:
            key, (page_count, merged) = pending.popitem()
            names = {part.label.name for part in merged.walk() if part.label.name}
            yield *key, page_count, wrappers.to_json(merged), sorted(names)

    for host, html in pages:
        wrapper = wrappers.build_wrapper(parse_page(html), keep_blocks=False)
        key = host, _structure_hash(wrapper)
        if key in pending:
            pending[key] = pending[key][0] + 1, wrappers.merge(pending[key][1], wrapper)
        else:
            pending[key], num_pending_parts = (1, wrapper), num_pending_parts + _size(
                wrapper
            )
        if num_pending_parts > _MAX_PENDING_PARTS:
            yield from flush()
            num_pending_parts = 0
    yield from flush()


def _with_single_page_names(shapes: DataFrame) -> DataFrame:
    """Replace each shape's `names` with `lone_names`: those on only one page of the host, or null if there are none."""
    occurrences = shapes.select(
        "host", "shape", "pages", F.explode("names").alias("name")
    )
    name_counts = occurrences.groupBy("host", "name").agg(
        F.sum("pages").alias("pages"), F.min("shape").alias("shape")
    )
    single_page_names = (
        name_counts.filter(F.col("pages") == 1)
        .groupBy("host", "shape")
        .agg(F.collect_list("name").alias("lone_names"))
    )
    return shapes.drop("names").join(
        single_page_names.hint("merge"), ["host", "shape"], "left"
    )


def _merge_counted_wrappers(
    first: tuple[int, Part], second: tuple[int, Part]
) -> tuple[int, Part]:
    """Sum two page counts and merge their wrappers."""
    return first[0] + second[0], wrappers.merge(first[1], second[1])


def _align_groups(
    rows: Iterator[tuple[Any, ...]], final: bool
) -> Iterator[tuple[Any, ...]]:
    """Yield one wrapper per host and group. Equal shapes are merged first, so input partitioning does not matter."""

    def load_pruned(wrapper_json: str, single_page_names: list[str] | None) -> Part:
        wrapper = wrappers.from_json(wrapper_json)
        return (
            wrappers.drop_named_elements(wrapper, set(single_page_names))
            if single_page_names
            else wrapper
        )

    def merge_shape(shape_rows: Iterable[tuple[Any, ...]]) -> tuple[int, Part]:
        return reduce(
            _merge_counted_wrappers,
            (
                (page_count, load_pruned(wrapper_json, names))
                for *_, page_count, wrapper_json, names in shape_rows
            ),
        )

    for key, group_rows in groupby(rows, itemgetter(0, 1)):
        page_count, wrapper = reduce(
            _merge_counted_wrappers,
            (
                merge_shape(shape_rows)
                for _, shape_rows in groupby(group_rows, itemgetter(2))
            ),
        )
        yield *key, page_count, wrappers.to_json(wrapper, final), None


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per `host`, with its `pages` count and a `wrapper` that `wrappers.from_json` can deserialize."""
    host_pages = _with_host(pages).select("host", "html").dropna(subset="host")
    merged = _with_single_page_names(
        materialize(
            map_rows(
                host_pages,
                _merge_wrappers_by_shape,
                f"{_WRAPPER_SCHEMA}, names array<string>",
            )
        )
    )
    for num_groups in _LEVELS:
        group = F.pmod("shape", F.lit(num_groups)).alias("group")
        with_group = merged.select(
            "host", group, "shape", "pages", "wrapper", "lone_names"
        )
        ordered = with_group.repartition("host", "group").sortWithinPartitions(
            "host", "group", "shape"
        )
        merged = map_rows(
            ordered,
            partial(_align_groups, final=num_groups == 1),
            f"{_WRAPPER_SCHEMA}, lone_names array<string>",
        )
    return merged.drop("shape", "lone_names")


def _extract_partition(pages: Iterator[tuple[Any, ...]]) -> Iterator[tuple[Any, ...]]:
    load_wrapper = lru_cache(maxsize=64)(wrappers.from_json)
    for page_id, url, html, wrapper_json in pages:
        page_wrapper = wrappers.build_wrapper(parse_page(html))
        yield page_id, url, extract_article_text(
            wrappers.with_host_stats(page_wrapper, load_wrapper(wrapper_json))
            if wrapper_json
            else page_wrapper
        )


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return each row's `page_id`, `url`, article `text` and `n_chars`, the text's length in code points.

    The text is empty if the html is null or contains no article. If the url is null or has no host, or the host has no
    wrapper, extraction uses the page alone. Duplicate rows and rows without an id each get their own result. Long
    pages are not truncated, and ties between regions go to the first. Other columns are ignored, and empty input
    returns an empty result.

    `host_wrappers` may come from `infer_wrappers` over an earlier crawl. By default they are inferred from `pages`.
    """
    wrappers_by_host = infer_wrappers(pages) if host_wrappers is None else host_wrappers
    lookup = LookupTable(wrappers_by_host, ["host"], "pages", F.octet_length("wrapper"))
    # Salt null hosts with join keys that match nothing, so that a shuffle does not send them all to one partition.
    salted_key = F.concat(F.lit("/"), F.xxhash64("page_id", "html").cast("string"))
    keyed = _with_host(pages).withColumn("host", F.coalesce("host", salted_key))
    joined = lookup.join(keyed, spread_by="page_id").select(
        "page_id", "url", "html", "wrapper"
    )
    texts = map_rows(
        joined, _extract_partition, "page_id bigint, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
