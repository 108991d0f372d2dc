"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each text block is a graph node. The classifier's log-odds that a block is content set its source or
sink capacity. Adjacent and sibling blocks are connected by edges whose capacity decreases with DOM
distance. This keeps a short line between paragraphs and drops a sentence surrounded by links.
The classifier is trained on the corpus, with labels derived from the pages' markup.
"""

import functools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmart.llm.html_blocks import SUBHEADINGS, Block, Element, text_blocks
from trackmart.llm.html_regions import Region, assign_regions
from trackmart.llm.min_cut import find_source_side
from trackmart.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    get_passthrough_ddl,
    split_batches,
)

DEFAULT_SAMPLE_PAGES = 2000

_BATCH_BYTES = 4 << 20
_SENTENCE_ENDS = tuple('.!?…。！？"”»')

# Log-odds added for a block's tag. These are fixed because the labels also come from markup:
# on a corpus with one dominant template, learned values would overfit to that template's tags.
_TAG_LOG_ODDS = {"li": 0.5, "p": 1.2, "blockquote": 1.2, "pre": 1.2}
_TAG_LOG_ODDS |= dict.fromkeys(("h1", *SUBHEADINGS), 2.0)

# Capacities are integers, in units of 0.1 log-odds.
_CAPACITY_PER_LOG_ODDS = 10
# Cost of a cut between adjacent blocks, indexed by the DOM distance between their elements.
_NEIGHBOUR_CAPACITIES = (30, 15, 15, 8, 4, 2)
# Cost of a cut between same-tag siblings. Lists and table rows are usually kept or dropped whole.
_SIBLING_CAPACITY = 5
_ITEM_CAPACITIES = dict.fromkeys(("dd", "li", "td", "th"), 20)
# Clamp the score so text features never outweigh markup that marks a block as boilerplate.
_MAX_FEATURE_LOG_ODDS = 7.0
_PRIOR_STRENGTH = 0.1
_NEWTON_STEPS = 25


class Shape(NamedTuple):
    """Binned text features of a block, with only 60 possible combinations."""

    length: int
    link_quarters: int
    ends_sentence: int

    @classmethod
    def of(cls, block: Block) -> "Shape":
        """Extract features. `length` is 0 up to 15 characters, plus 1 per doubling, capped at 5."""
        return cls(
            min((len(block.text) // 16).bit_length(), 5),
            round(4 * block.link_share),
            int(block.text.endswith(_SENTENCE_ENDS)),
        )


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression on block features: an intercept, then one weight per `Shape` field.

    The default weights are the prior: long, punctuated text without links is content.
    """

    weights: tuple[float, ...] = (-2.0, 0.9, -1.25, 0.8)

    def log_odds(self, shape: Shape) -> float:
        """Return the clamped log-odds that a block with these features is content."""
        logit = sum(weight * value for weight, value in zip(self.weights, (1, *shape)))
        return min(max(logit, -_MAX_FEATURE_LOG_ODDS), _MAX_FEATURE_LOG_ODDS)


def fit_classifier(
    pages_df: DataFrame, sample_pages: int = DEFAULT_SAMPLE_PAGES
) -> BlockClassifier:
    """Fit a block classifier on the `sample_pages` pages with the lowest hash of id and URL.

    Training examples are the blocks that markup labels as article or boilerplate. Only counts per
    label and feature combination are collected to the driver. Weights are regularized towards the
    prior, which is returned unchanged if either class is missing.
    """
    page_hash = F.xxhash64("page_id", "url")
    lowest_hashes_df = (
        pages_df.select(page_hash.alias("draw")).orderBy("draw").limit(sample_pages)
    )
    sample_df = pages_df.filter(
        page_hash <= F.lit(lowest_hashes_df.agg(F.max("draw")).first()[0])
    ).select("html")

    def count_examples(batches: Batches) -> Iterator[Columns]:
        counts = Counter()
        for batch in split_batches(batches, "html", _BATCH_BYTES):
            for blocks in map(text_blocks, batch["html"].fill_null("").to_pylist()):
                counts.update(
                    (int(region is Region.ARTICLE), *Shape.of(block))
                    for block, region in zip(blocks, assign_regions(blocks))
                    if region in (Region.ARTICLE, Region.FURNITURE)
                )
        yield {"example": list(counts), "blocks": list(counts.values())}

    partial_counts_df = map_batches(
        sample_df, count_examples, "example array<int>, blocks long"
    )
    example_counts = sorted(
        partial_counts_df.groupBy("example").sum("blocks").collect()
    )
    if len({example[0] for example, _ in example_counts}) < 2:
        return BlockClassifier()
    examples, counts = map(np.array, zip(*example_counts))
    return _fit_logistic_regression(examples[:, 1:], examples[:, 0], counts)


def extract_main_text(pages_df: DataFrame, classifier: BlockClassifier) -> DataFrame:
    """Return `page_id`, `url` and the `text` extracted from `html`, one content block per line.

    Pages that are null, empty or have no content produce an empty string. Malformed markup is
    parsed on a best-effort basis, and pages are never truncated. Each input row produces one output
    row without a shuffle, even if its id is null or duplicated. Other columns are ignored. Empty
    input produces empty output.
    """

    def extract_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "html", _BATCH_BYTES):
            texts = [
                extract_page_text(html or "", classifier)
                for html in batch["html"].to_pylist()
            ]
            yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    schema = f"{get_passthrough_ddl(pages_df, 'page_id', 'url')}, text string"
    return map_batches(
        pages_df.select("page_id", "url", "html"), extract_batches, schema
    )


def extract_page_text(html: str, classifier: BlockClassifier) -> str:
    """Return the text of the blocks in one page that the minimum cut classifies as content.

    If there are none, the page may consist of only a few short lines, so retry with its main
    container treated as the article.
    """
    blocks = text_blocks(html)
    regions = assign_regions(blocks)
    fallback_regions = [
        Region.ARTICLE if region is Region.IN_FULLEST_BOX else region
        for region in regions
    ]
    return _extract_content(blocks, regions, classifier) or _extract_content(
        blocks, fallback_regions, classifier
    )


def _extract_content(
    blocks: list[Block], regions: list[Region], classifier: BlockClassifier
) -> str:
    terminal_capacities = [
        _terminal_capacity(classifier, Shape.of(block), block.box.tag, region)
        for block, region in zip(blocks, regions)
    ]
    content_flags = find_source_side(terminal_capacities, _smoothness_edges(blocks))
    return "\n".join(
        block.text for block, is_content in zip(blocks, content_flags) if is_content
    )


@functools.lru_cache(maxsize=4096)
def _terminal_capacity(
    classifier: BlockClassifier, shape: Shape, tag: str, region: Region
) -> int:
    logit = classifier.log_odds(shape) + _TAG_LOG_ODDS.get(tag, 0) + region.value
    return round(_CAPACITY_PER_LOG_ODDS * logit)


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    last_index_by_key = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _dom_distance(
                blocks[index - 1].box, block.box, len(_NEIGHBOUR_CAPACITIES) - 1
            )
            yield index - 1, index, _NEIGHBOUR_CAPACITIES[distance]
        sibling_key = (block.box.parent, block.box.tag)
        if sibling_key in last_index_by_key:
            yield last_index_by_key[sibling_key], index, _ITEM_CAPACITIES.get(
                block.box.tag, _SIBLING_CAPACITY
            )
        last_index_by_key[sibling_key] = index


def _dom_distance(a: Element, b: Element, max_distance: int) -> int:
    distance = 0
    while a is not b and distance < max_distance:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> BlockClassifier:
    """Minimize the class-balanced log loss with L2 regularization towards the prior."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    sample_weights = counts / np.bincount(labels, counts)[labels] / 2
    prior = np.array(BlockClassifier().weights)
    # Use an upper bound on the Hessian so the Newton steps never overshoot.
    hessian_bound = (
        design_matrix.T * sample_weights @ design_matrix / 4
        + _PRIOR_STRENGTH * np.eye(len(prior))
    )
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        errors = 1 / (1 + np.exp(-design_matrix @ weights)) - labels
        gradient = design_matrix.T @ (sample_weights * errors) + _PRIOR_STRENGTH * (
            weights - prior
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return BlockClassifier(tuple(weights.tolist()))
