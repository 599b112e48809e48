"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a root-to-leaf tag path, which has far more text and punctuation than
the paths of menus and teasers. Both are summed per path and normalized by block count. These ratios
are smoothed across related paths, so that headlines and lists benefit from nearby paragraphs. They
are then combined into one score and thresholded at a fraction of the page's maximum.

Reader comments and notices are also prose, and may be longer than the article. Text is therefore
down-weighted if it is in a list of authored records, far from the headline, or before it.
Boilerplate names such as "sidebar" also penalize a path, but never exclude the top-scoring one.
"""

import math
import re
from collections import defaultdict
from itertools import groupby, pairwise
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from lorelake.functions.text import null_to_empty
from lorelake.llm.batches import make_sliced_udf
from lorelake.llm.columns import with_struct_fields
from lorelake.llm.tag_paths import (
    ARTICLE_WORDS,
    HEADING_TAGS,
    PROSE_TAGS,
    Page,
    TagPath,
    parse,
)

# Sentence and clause punctuation in Latin, Arabic, Indic and East Asian scripts.
PUNCTUATION = ".,;:!?،؟।。、，；：！？"

# Fraction of a ratio retained when smoothing across a container boundary.
CONTAINER_ENTRY_DAMPING = 0.6
CONTAINER_EXIT_DAMPING = 0.15
ARTICLE_EXIT_DAMPING = 0.02

# Weights for text outside the element marked as the article, depending on whether it contains the headline.
OUTSIDE_HEADLINED_ARTICLE_WEIGHT = 0.01
OUTSIDE_ARTICLE_WEIGHT = 0.2

# Weights for text in a record or before the headline, and the decay per container between text and headline.
RECORD_WEIGHT = 0.05
BEFORE_HEADLINE_WEIGHT = 0.1
HEADLINE_DISTANCE_DECAY = 0.6

# Headlines are short, so they only need to reach this fraction of the threshold.
HEADLINE_ALLOWANCE = 0.05
MAX_LINK_DENSITY = 0.6

_PUNCTUATION_PATTERN = re.compile(f"[{re.escape(PUNCTUATION)}]")


def extract_main_text(
    pages: DataFrame, threshold: float = 0.2, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in order, without markup or repeated whitespace.

    Null or empty HTML and boilerplate-only pages produce an empty string. Pages are parsed in full at any
    length or depth. Paths with equal scores are kept or dropped together, and duplicate rows get the same
    text. An existing ``text`` column is replaced. Empty input returns an empty DataFrame.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, threshold) for html in batch.to_pylist()],
            pa.string(),
        )

    return with_struct_fields(
        pages,
        struct(
            make_sliced_udf(pages.sparkSession, extract_batch, "string")(
                null_to_empty(html_column)
            ).alias("text")
        ),
    )


def extract_page_text(html: str, threshold: float = 0.2) -> str:
    """Extract the main text from a single HTML page."""
    page = parse(html)
    selected = _select_content_paths(page, threshold)
    content = (text for text in page.texts if selected[text.path.number])
    blocks = (
        "".join(text.value for text in texts)
        for _, texts in groupby(content, attrgetter("block"))
    )
    return " ".join(" ".join(blocks).split())


def _select_content_paths(page: Page, threshold: float) -> list[bool]:
    plain_chars, link_chars, punct_counts, block_ids = _compute_path_stats(page)
    in_article = _propagate_to_descendants(
        page, [path.label.article for path in page.paths]
    )

    def compute_raw_scores(scales: list[float]) -> list[float]:
        return [
            length * scale * (1 + count * scale)
            for length, count, scale in zip(plain_chars, punct_counts, scales)
        ]

    # Dividing by the square root of the block count rewards both total text length and long blocks.
    scales = [1 / math.sqrt(max(len(ids), 1)) for ids in block_ids]
    weights = _compute_path_weights(
        page,
        plain_chars,
        link_chars,
        in_article,
        _flag_best_path_ancestors(page, compute_raw_scores(scales), in_article),
    )
    scales = [scale * weight for scale, weight in zip(scales, weights)]
    scales = [
        scale * in_subtree
        for scale, in_subtree in zip(
            scales, _flag_headline_subtree(page, compute_raw_scores(scales), block_ids)
        )
    ]
    length_ratios = _smooth_ratios(
        page, [total * scale for total, scale in zip(plain_chars, scales)], in_article
    )
    punct_ratios = _smooth_ratios(
        page, [total * scale for total, scale in zip(punct_counts, scales)], in_article
    )
    scores = [
        length * (1 + punct) * (scale > 0)
        for length, punct, scale in zip(length_ratios, punct_ratios, scales)
    ]

    cutoff = threshold * max(scores)
    path_cutoffs = (
        cutoff * HEADLINE_ALLOWANCE if path.label.tag == "h1" else cutoff
        for path in page.paths
    )
    selected = [
        score > 0 and score >= min_score
        for score, min_score in zip(scores, path_cutoffs)
    ]

    # Include a headline directly before the selected text, unless that text already starts with a heading.
    for previous, current in pairwise(
        [page.paths[0], *(text.path for text in page.texts if text.value.strip())]
    ):
        if selected[current.number]:
            is_leading_headline = (
                previous.label.tag == "h1" and current.label.tag not in HEADING_TAGS
            )
            selected[previous.number] = (
                is_leading_headline and scales[previous.number] > 0
            )
            break
    return selected


def _compute_path_stats(
    page: Page,
) -> tuple[list[int], list[int], list[int], list[set[int]]]:
    """Return per-path counts of non-link characters, link characters and punctuation, plus non-empty block ids."""
    plain_chars, link_chars, punct_counts = ([0] * len(page.paths) for _ in range(3))
    block_ids = [set() for _ in page.paths]
    for value, path, block, in_link in page.texts:
        if length := len(value.strip()):
            (link_chars if in_link else plain_chars)[path.number] += length
            punct_counts[path.number] += (
                0 if in_link else len(_PUNCTUATION_PATTERN.findall(value))
            )
            block_ids[path.number].add(block)
    return plain_chars, link_chars, punct_counts, block_ids


def _flag_best_path_ancestors(
    page: Page, scores: list[float], in_article: list[bool]
) -> list[int]:
    """Flag the top-scoring paths and their ancestors. Boilerplate names are penalized here, not excluded."""
    weights = [1.0] * len(page.paths)
    for path in page.paths[1:]:
        weights[path.number] = (
            weights[path.parent.number]
            * path.label.credit
            * (RECORD_WEIGHT if path.label.record else 1)
        )
    weighted_scores = [
        math.sqrt(score)
        * weight
        * (1 if inside else OUTSIDE_ARTICLE_WEIGHT)
        * (path.label.tag not in HEADING_TAGS)
        for path, score, weight, inside in zip(page.paths, scores, weights, in_article)
    ]
    max_score = max(weighted_scores)
    return _sum_subtrees(
        page,
        [int(weighted_score == max_score > 0) for weighted_score in weighted_scores],
    )


def _compute_path_weights(
    page: Page,
    plain_chars: list[int],
    link_chars: list[int],
    in_article: list[bool],
    contains_best: list[int],
) -> list[float]:
    """Compute path weights, excluding boilerplate and link-heavy navigation and down-weighting non-article text.

    An element is treated as a page wrapper if it contains the top-scoring path, the ``main`` element, or the
    headline and most of the text. Wrappers are not excluded, even if they are forms or have boilerplate names.
    """
    tags = [path.label.tag for path in page.paths]
    headlines = [
        int(tag == "h1" and plain_chars[idx] + link_chars[idx] > 0)
        for idx, tag in enumerate(tags)
    ]
    subtree_chars = _sum_subtrees(page, plain_chars)
    subtree_headlines = _sum_subtrees(page, headlines)
    subtree_main_tags = _sum_subtrees(page, [int(tag == "main") for tag in tags])
    in_headlined_article = _propagate_to_descendants(
        page, [path.label.headed and _is_whole_article(path) for path in page.paths]
    )

    def is_page_wrapper(idx: int) -> bool:
        is_header = tags[idx] == "header" or "header" in page.paths[idx].label.words
        has_headline_and_body = (
            subtree_headlines[idx]
            and not is_header
            and 2 * subtree_chars[idx] > subtree_chars[0]
        )
        return bool(
            contains_best[idx] or subtree_main_tags[idx] or has_headline_and_body
        )

    def is_prose(idx: int) -> bool:
        length = plain_chars[idx] + link_chars[idx]
        return length > 0 and (
            tags[idx] in HEADING_TAGS
            or in_headlined_article[idx]
            or link_chars[idx] <= MAX_LINK_DENSITY * length
        )

    in_boilerplate = _propagate_to_descendants(
        page,
        [
            path.label.furniture and not is_page_wrapper(path.number)
            for path in page.paths
        ],
    )
    in_main_or_article = _propagate_to_descendants(
        page, [tag == "main" or inside for tag, inside in zip(tags, in_article)]
    )
    is_candidate = [
        bool(headlines[idx] and in_main_or_article[idx])
        or is_prose(idx)
        and not in_boilerplate[idx]
        for idx in range(len(tags))
    ]
    in_record = _propagate_to_descendants(
        page, [path.label.record for path in page.paths]
    )
    body_indices = [
        idx
        for idx, tag in enumerate(tags)
        if is_candidate[idx] and tag not in HEADING_TAGS and not in_record[idx]
    ]

    if any(in_headlined_article[idx] for idx in body_indices):
        is_preferred, outside_weight = (
            in_headlined_article,
            OUTSIDE_HEADLINED_ARTICLE_WEIGHT,
        )
    else:
        is_preferred, outside_weight = in_article, (
            OUTSIDE_ARTICLE_WEIGHT
            if any(in_article[idx] for idx in body_indices)
            else 1
        )
    return [
        eligible
        * (1 if inside else outside_weight)
        * (RECORD_WEIGHT if is_record else 1)
        for eligible, inside, is_record in zip(is_candidate, is_preferred, in_record)
    ]


def _is_whole_article(path: TagPath) -> bool:
    """Return whether a path is a whole article, not a section (``article-intro``) or a listing (``post-list``)."""
    return path.label.article and (
        path.label.tag == "article" or path.label.words <= ARTICLE_WORDS
    )


def _flag_headline_subtree(
    page: Page, scores: list[float], block_ids: list[set[int]]
) -> list[bool]:
    """Flag the paths in the smallest subtree that contains a headline and its top-scoring body text.

    An element marked as an article is never split. If the page has no headline, all paths are flagged.
    """
    headline_paths = [
        path for path in page.paths if path.label.tag == "h1" and scores[path.number]
    ]
    body_paths = [
        path
        for path in page.paths
        if path.label.tag not in HEADING_TAGS and scores[path.number]
    ]
    if not headline_paths or not body_paths:
        return [True] * len(page.paths)

    # Nested wrappers around the same text don't add to the distance from the headline.
    subtree_path_counts = _sum_subtrees(
        page,
        [
            int(scores[path.number] > 0 and path.label.tag != "h1")
            for path in page.paths
        ],
    )
    distances = [0] * len(page.paths)
    containers = [page.paths[0]]
    for path in reversed(page.paths[1:]):
        if path.label.headed:
            parent_distance = distances[path.number] + (
                0
                < subtree_path_counts[path.number]
                < subtree_path_counts[path.parent.number]
            )
            distances[path.parent.number] = max(
                distances[path.parent.number], parent_distance
            )
    for path in page.paths[1:]:
        parent_container = containers[path.parent.number]
        containers.append(
            path
            if path.label.headed and not _is_whole_article(parent_container)
            else parent_container
        )
    first_headline_block = min(min(block_ids[path.number]) for path in headline_paths)

    def compute_weighted_score(path: TagPath) -> float:
        container = containers[path.number]
        decay = HEADLINE_DISTANCE_DECAY ** max(
            distances[container.number] - (path.parent is container), 0
        )
        return (
            math.sqrt(scores[path.number])
            * decay
            * (
                BEFORE_HEADLINE_WEIGHT
                if max(block_ids[path.number]) < first_headline_block
                else 1
            )
        )

    best_container = containers[max(body_paths, key=compute_weighted_score).number]
    return _propagate_to_descendants(
        page, [path is best_container for path in page.paths]
    )


def _smooth_ratios(
    page: Page, ratios: list[float], in_article: list[bool]
) -> list[float]:
    """Assign each path the maximum ratio over all paths, damped by the container boundaries between them."""
    smoothed, edges = list(ratios), []
    for path in page.paths[1:]:
        edges.append(
            (
                path.number,
                path.parent.number,
                *_boundary_damping(path, in_article[path.parent.number]),
            )
        )
    for child, parent, exit_damping, _ in reversed(edges):
        smoothed[parent] = max(smoothed[parent], smoothed[child] * exit_damping)

    # The article section containing the headline takes the maximum ratio among its sibling sections.
    sections = [
        path
        for path in page.paths
        if path.label.article and not _is_whole_article(path)
    ]
    max_by_parent = defaultdict(int)
    for section in sections:
        max_by_parent[section.parent] = max(
            max_by_parent[section.parent], smoothed[section.number]
        )
    for section in sections:
        smoothed[section.number] = (
            max_by_parent[section.parent]
            if section.label.headed
            else smoothed[section.number]
        )

    for child, parent, _, entry_damping in edges:
        smoothed[child] = max(smoothed[child], smoothed[parent] * entry_damping)
    return smoothed


def _boundary_damping(path: TagPath, in_article: bool) -> tuple[float, float]:
    """Return the (exit, entry) damping factors for the boundary between a path and its parent.

    Following the HTML standard, nested articles are treated as comments on the outer article.
    """
    if path.label.tag == "article" and path.label.record:
        return ARTICLE_EXIT_DAMPING, ARTICLE_EXIT_DAMPING
    if in_article or path.label.tag in PROSE_TAGS and not path.label.record:
        return 1, 1
    return (
        ARTICLE_EXIT_DAMPING if path.label.tag == "article" else CONTAINER_EXIT_DAMPING
    ), CONTAINER_ENTRY_DAMPING


def _propagate_to_descendants(page: Page, flags: list[bool]) -> list[bool]:
    """Propagate each path's flag to its descendants in place, and return the flags."""
    for path in page.paths[1:]:
        flags[path.number] |= flags[path.parent.number]
    return flags


def _sum_subtrees(page: Page, values: list[int]) -> list[int]:
    """Sum the values over each path and its descendants."""
    sums = list(values)
    for path in reversed(page.paths[1:]):
        sums[path.parent.number] += sums[path.number]
    return sums
