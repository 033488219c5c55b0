"""Extract the main text of web pages by removing the lines they share with their nearest neighbours.

Pages on the same host with similar paths share a template. After sorting by host and path, each page is paired with
the closer of its two adjacent pages, or with both on a tie; duplicates of the page are skipped.
Each pair's lines are aligned by longest common subsequence, and the aligned lines are treated as template.

Two articles may quote the same paragraph, so a paragraph marked up as article content counts as template only if
all nearby pages on the host contain it too, and there are at least two of them. Diffing cannot detect boilerplate
whose text differs on every page, so that is removed afterwards based on its markup.

Each page is parsed once and its lines are shuffled once, into equal-sized range partitions that may split a host.
Pages at either end of a partition are replicated to adjacent partitions, so boundaries do not affect the result.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    concat_ws,
    dense_rank,
    desc,
    least,
    make_valid_utf8,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from ebbwatch.llm.alignment import find_lcs_positions
from ebbwatch.llm.batches import (
    rows_to_batch,
    iter_batch_rows,
    iter_text_slices,
    sanitize_text,
)
from ebbwatch.llm.html_lines import (
    ARTICLE,
    BOILERPLATE,
    HEADLINE,
    LINK,
    NAMED_BOILERPLATE,
    PROSE,
    IN_BOILERPLATE_WRAPPER,
    parse_page,
)
from ebbwatch.llm.url_filter import extract_host, extract_path
from ebbwatch.session import get_shuffle_partitions

# Number of pages on each side of a page, in sort order, that count as its neighbours.
NEIGHBORS_PER_SIDE = 4
_SEPARATOR = "\x00"


class _PartitionedPage(NamedTuple):
    """A parsed page assigned to a range partition. `guest` marks a replica that is only used as a neighbour."""

    page_id: object
    url: str | None
    key: str
    range: int
    guest: bool
    headline: str
    text: str
    kinds: bytes


class _RangeBounds(NamedTuple):
    """The first key of each range partition, and the lowest and highest keys it needs, including neighbours."""

    starts: list[str]
    lowest: list[str]
    highest: list[str]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return the id, URL and main `text` (one line per block) for each (`page_id`, `url`, `html`) row.

    `n_shared_lines` counts lines removed by diffing, and `n_marked_lines` those then removed based on markup. Null
    HTML gives empty text. A page that has no host, is the only one on its host, or has only duplicates as neighbours
    is filtered by markup alone. Ties on URL are broken by id, and duplicate rows are preserved. Long pages are
    aligned in full, other columns are dropped, and empty input gives empty output.
    """
    sort_key = concat_ws(
        _SEPARATOR,
        extract_host("url"),
        extract_path("url"),
        col("page_id").cast("string"),
    ).alias("key")
    keyed_df = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        sort_key,
        sanitize_text("html").alias("html"),
    )
    ranges = _compute_range_bounds(keyed_df.select("key"))

    id_fields = list(to_arrow_schema(keyed_df.select("page_id", "url").schema))
    field_types = [
        pa.string(),
        pa.int32(),
        pa.bool_(),
        pa.string(),
        pa.string(),
        pa.binary(),
    ]
    parsed_schema = pa.schema(
        [*id_fields, *zip(_PartitionedPage._fields[2:], field_types, strict=True)]
    )
    output_schema = pa.schema(
        [
            *id_fields,
            ("text", pa.string()),
            ("n_shared_lines", pa.int64()),
            ("n_marked_lines", pa.int64()),
        ]
    )
    parsed_df = keyed_df.mapInArrow(
        partial(_parse_pages, ranges=ranges, schema=parsed_schema),
        from_arrow_schema(parsed_schema),
    )
    sorted_df = parsed_df.repartitionById(
        max(len(ranges.starts), 1), "range"
    ).sortWithinPartitions("key", "text")
    return sorted_df.mapInArrow(
        partial(_diff_pages, schema=output_schema), from_arrow_schema(output_schema)
    )


def _compute_range_bounds(keys_df: DataFrame) -> _RangeBounds:
    """Range-partition the keys and return the bounds. Only the first and last few keys of each partition are collected."""
    partitioned_df = keys_df.repartitionByRange(
        get_shuffle_partitions(keys_df.sparkSession), "key"
    ).withColumn("range", spark_partition_id())
    ranks = (
        dense_rank().over(Window.partitionBy("range").orderBy(order("key")))
        for order in (asc, desc)
    )
    boundaries = partitioned_df.withColumn("rank", least(*ranks)).where(
        col("rank") <= NEIGHBORS_PER_SIDE
    )
    boundaries = sorted(
        row[1]
        for row in boundaries.groupBy("range")
        .agg(sort_array(collect_set("key")))
        .collect()
    )
    boundary_keys = [key for keys in boundaries for key in keys]
    return _RangeBounds(
        [keys[0] for keys in boundaries],
        [
            boundary_keys[
                max(bisect_left(boundary_keys, keys[0]) - NEIGHBORS_PER_SIDE, 0)
            ]
            for keys in boundaries
        ],
        [
            boundary_keys[
                min(
                    bisect_left(boundary_keys, keys[-1]) + NEIGHBORS_PER_SIDE,
                    len(boundary_keys) - 1,
                )
            ]
            for keys in boundaries
        ],
    )


def _parse_pages(
    batches: Iterator[pa.RecordBatch], ranges: _RangeBounds, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["html"]):
            parsed_pages = []
            for page_id, url, key, html in iter_batch_rows(batch[chunk]):
                page = parse_page(html, inline_adverts=False)
                primary_partition = bisect_right(ranges.starts, key) - 1
                tagged_lines = zip(page.lines, page.kinds, strict=True)
                headline = "\n".join(
                    line
                    for line, kind in tagged_lines
                    if kind & HEADLINE and _is_article(kind)
                )
                content = (
                    headline and f"{page.title}\n{headline}",
                    "\n".join(page.lines),
                    bytes(page.kinds),
                )
                for partition in range(
                    bisect_left(ranges.highest, key), bisect_right(ranges.lowest, key)
                ):
                    parsed_pages.append(
                        _PartitionedPage(
                            page_id,
                            url,
                            key,
                            partition,
                            partition != primary_partition,
                            *content,
                        )
                    )
            yield rows_to_batch(parsed_pages, schema)


def _diff_pages(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def extract_batch(pages: list[_PartitionedPage | None]) -> pa.RecordBatch:
        indices = (
            i
            for i in range(NEIGHBORS_PER_SIDE, len(pages) - NEIGHBORS_PER_SIDE)
            if pages[i] and not pages[i].guest
        )
        rows = [
            _extract_page_text(
                pages[i],
                pages[i - NEIGHBORS_PER_SIDE : i][::-1],
                pages[i + 1 : i + 1 + NEIGHBORS_PER_SIDE],
            )
            for i in indices
        ]
        return rows_to_batch(rows, schema)

    window: list[_PartitionedPage | None] = [None] * 2 * NEIGHBORS_PER_SIDE
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            window = [
                *window[-2 * NEIGHBORS_PER_SIDE :],
                *map(_PartitionedPage._make, iter_batch_rows(batch[chunk])),
            ]
            yield extract_batch(window)
    yield extract_batch(
        [*window[-2 * NEIGHBORS_PER_SIDE :], *[None] * NEIGHBORS_PER_SIDE]
    )


def _extract_page_text(
    page: _PartitionedPage, *neighbors_by_side: list[_PartitionedPage | None]
) -> tuple:
    lines = page.text.splitlines()
    template_indices = _find_template_lines(page, lines, neighbors_by_side)
    remaining_lines = [
        (lines[i], kind)
        for i, kind in enumerate(page.kinds)
        if i not in template_indices
    ]
    main_lines = _remove_boilerplate(remaining_lines)
    return (
        page.page_id,
        page.url,
        "\n".join(main_lines),
        len(template_indices),
        len(remaining_lines) - len(main_lines),
    )


def _find_template_lines(
    page: _PartitionedPage,
    lines: list[str],
    neighbors_by_side: Sequence[list[_PartitionedPage | None]],
) -> set[int]:
    """Return the indices of template lines: non-prose found in any paired page, and prose found in all of them."""
    alignment_iters = [
        _align_with_neighbors(page, lines, neighbors) for neighbors in neighbors_by_side
    ]
    adjacent = [
        alignment
        for alignments in alignment_iters
        for alignment in islice(alignments, 1)
    ]
    closest = [
        aligned
        for depth, aligned in adjacent
        if depth == max(other_depth for other_depth, _ in adjacent)
    ]
    template_indices, article_indices = set(), set()
    for i in set().union(*closest):
        if not page.kinds[i] & PROSE:
            template_indices.add(i)
        elif all(i in aligned for aligned in closest):
            (article_indices if _is_article(page.kinds[i]) else template_indices).add(i)
    if (
        article_indices
        and len(
            all_alignments := [
                aligned for _, aligned in chain(adjacent, *alignment_iters)
            ]
        )
        > 1
    ):
        template_indices |= article_indices.intersection(*all_alignments)
    return template_indices


def _align_with_neighbors(
    page: _PartitionedPage, lines: list[str], neighbors: list[_PartitionedPage | None]
) -> Iterator[tuple[int, set[int]]]:
    """Yield (common path depth, aligned indices of `lines`) for each same-host neighbour, skipping duplicates.

    A duplicate has the same title and article headline, or contains all of the page's non-boilerplate lines.
    """
    content_indices = {
        i
        for i, kind in enumerate(page.kinds)
        if not kind & (BOILERPLATE | IN_BOILERPLATE_WRAPPER)
    }
    for neighbor in filter(None, neighbors):
        if (depth := _common_path_depth(page.key, neighbor.key)) and not (
            page.headline and page.headline == neighbor.headline
        ):
            aligned = set(find_lcs_positions(lines, neighbor.text.splitlines()))
            if not aligned.issuperset(content_indices or range(len(lines))):
                yield depth, aligned


def _remove_boilerplate(tagged_lines: list[tuple[str, int]]) -> list[str]:
    """Return the most reliable candidate with body text: article markup, unmarked text, or prose in a boilerplate wrapper."""
    predicates = (
        lambda kind: _is_article(kind)
        and not kind & NAMED_BOILERPLATE
        or kind == PROSE | HEADLINE,
        lambda kind: _is_article(kind) or kind == PROSE | HEADLINE,
        lambda kind: not kind & (BOILERPLATE | IN_BOILERPLATE_WRAPPER)
        and (kind & HEADLINE or not kind & LINK),
        lambda kind: kind & (PROSE | LINK | BOILERPLATE) == PROSE,
    )
    has_article = any(_is_article(kind) for _, kind in tagged_lines)
    candidates = [
        [tagged for tagged in tagged_lines if predicate(tagged[1])]
        for predicate in (predicates[:2] if has_article else predicates[2:])
    ]
    with_body = (
        candidate
        for candidate in candidates
        if any(not kind & HEADLINE for _, kind in candidate)
    )
    return [
        line
        for line, _ in next(with_body, candidates[-1] if has_article else candidates[0])
    ]


def _common_path_depth(left_key: str, right_key: str) -> int:
    """Count the leading components (host, then directories) that two keys have in common."""
    return sum(takewhile(bool, map(str.__eq__, _steps(left_key), _steps(right_key))))


def _steps(key: str) -> list[str]:
    host, path, *_ = key.split(_SEPARATOR)
    return [host, *path.split("/")[1:-1]] if host else []


def _is_article(kind: int) -> bool:
    return kind & (ARTICLE | BOILERPLATE | IN_BOILERPLATE_WRAPPER) == ARTICLE
