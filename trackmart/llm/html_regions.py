"""Use markup hints to assign each block to an article, boilerplate or intermediate region."""

import enum
import re
from collections import Counter

from trackmart.llm.html_blocks import (
    AS_MAIN,
    CONTENT_HINTS,
    BOILERPLATE_TAGS,
    SUBHEADINGS,
    Block,
    Element,
)

# Headings that introduce trailing comment or related-article sections.
_APPENDIX_HEADING = re.compile(
    r"(\d+ )?(reader |user )?(comments?|replies)( \(\d+\))?|\d+ responses?|leave a (comment|reply)"
    r"|(more|popular|recent|related) (articles|posts|stories)|you (may|might) also like",
    re.IGNORECASE,
)
# Score multiplier for the title's container, so longer comment sections do not outrank it.
_TITLE_BOX_WEIGHT = 4
# Minimum non-heading characters for a titled `<article>` to count as content, not just a wrapper.
_MIN_BODY_CHARS = 200
_MIN_PARAGRAPH_CHARS = 100


class Region(enum.Enum):
    """A page region inferred from markup. The value is added to a block's content log-odds."""

    FURNITURE = -14.0
    BESIDE_ARTICLE = -5.0
    BESIDE_FULLEST_BOX = -3.0
    IN_FULLEST_BOX = 0.5
    ARTICLE = 4.0


def assign_regions(blocks: list[Block]) -> list[Region]:
    """Assign a page region to each block.

    The article is identified by the most explicit content hint that covers the title or a quarter
    of the unlinked, non-boilerplate text. This stops teasers in `<article>` tags from displacing
    main text that lacks the tag. If no hint qualifies, the container with the most text is used as
    a weaker signal.
    """
    boilerplate_flags = _boilerplate_flags(blocks)
    candidates = [
        block
        for block, is_boilerplate in zip(blocks, boilerplate_flags)
        if not is_boilerplate
    ]
    char_counts = Counter()
    for block in candidates:
        char_counts[block.box.claims] += len(block.text) * (1 - block.link_share)

    def is_article_hint(hint: int) -> bool:
        covered_chars = sum(
            count for hints, count in char_counts.items() if hints & hint
        )
        title_matches = (
            block.box.claims & hint for block in candidates if block.box.tag == "h1"
        )
        return covered_chars > 0 and (
            4 * covered_chars >= char_counts.total() or any(title_matches)
        )

    if hint := next(filter(is_article_hint, CONTENT_HINTS), 0):
        inside_region, outside_region = Region.ARTICLE, Region.BESIDE_ARTICLE
        inside_flags = [block.box.claims & hint for block in blocks]
    else:
        title_containers = _find_title_containers(candidates)
        main_container, inside_region = (
            _find_main_container(candidates, title_containers),
            Region.IN_FULLEST_BOX,
        )
        outside_region = (
            Region.BESIDE_ARTICLE
            if main_container in title_containers
            else Region.BESIDE_FULLEST_BOX
        )
        inside_flags = [
            block.box.tag == "h1" or main_container and main_container.holds(block.box)
            for block in blocks
        ]
    regions = (
        inside_region if is_inside else outside_region for is_inside in inside_flags
    )
    return [
        Region.FURNITURE if is_boilerplate else region
        for region, is_boilerplate in zip(regions, boilerplate_flags)
    ]


def _find_title_containers(blocks: list[Block]) -> set[Element]:
    """Find elements with an unlinked title and multiple paragraphs, excluding page-level ones."""
    title_parents, paragraph_counts = set(), Counter()
    for block in blocks:
        parent = block.box.parent or block.box
        if block.box.tag == "h1" and block.link_share < 1:
            title_parents.add(parent)
        elif len(block.text) >= _MIN_PARAGRAPH_CHARS:
            paragraph_counts.update([parent, parent.parent])
    return {
        element
        for element in title_parents
        if paragraph_counts[element] > 1 and element.tag not in ("", "html", "body")
    }


def _find_main_container(
    blocks: list[Block], title_containers: set[Element]
) -> Element | None:
    """Find the element with the most unlinked child text, counting grandchildren at half weight."""
    scores = Counter()
    for block in blocks:
        parent = block.box.parent or block.box
        unlinked_chars = len(block.text) * (1 - block.link_share)
        scores[parent] += unlinked_chars
        scores[parent.parent or parent] += unlinked_chars / 2
    for container in title_containers:
        scores[container] *= _TITLE_BOX_WEIGHT
    return max(scores, key=scores.get, default=None)


def _boilerplate_flags(blocks: list[Block]) -> list[bool]:
    """Flag blocks that markup identifies as menus, ads, forms, comments or other boilerplate."""
    explicit_flags = _explicit_boilerplate_flags(blocks)
    return list(
        map(
            any,
            zip(
                explicit_flags,
                _in_secondary_article(blocks, explicit_flags),
                _in_trailing_section(blocks),
            ),
        )
    )


def _explicit_boilerplate_flags(blocks: list[Block]) -> list[bool]:
    """Flag blocks inside an element whose tag or attributes mark it as boilerplate.

    Some sites wrap the whole page in a form, or in an element named after its sidebar. Such
    wrappers are exempt if they contain most of the text as well as the title or `<main>`.
    Headings inside an article's or section's own header are also exempt.
    """
    char_counts = Counter()
    title_counts = Counter()
    in_main = Counter()
    for block in blocks:
        char_counts[block.box.furniture] += len(block.text)
        title_counts[block.box.furniture] += block.box.tag == "h1"
        in_main[block.box.furniture] += block.box.claims & AS_MAIN
    total_chars = sum(char_counts.values())

    candidates = set()
    for element in list(char_counts):
        while element is not None and element not in candidates:
            candidates.add(element)
            element = element.parent.furniture
    deepest_first = sorted(candidates, key=lambda element: -element.depth)
    for element in deepest_first:
        for counter in (char_counts, title_counts, in_main):
            counter[element.parent.furniture] += counter[element]

    flags_by_element = {None: False}
    for element in reversed(deepest_first):
        has_title_or_main = title_counts[element] or (
            in_main[element] and not element.parent.claims & AS_MAIN
        )
        is_wrapper = (
            has_title_or_main
            and 2 * char_counts[element] > total_chars
            and element.tag not in BOILERPLATE_TAGS
        )
        flags_by_element[element] = (
            flags_by_element[element.parent.furniture] or not is_wrapper
        )

    def is_boilerplate(block_element: Element) -> bool:
        ancestor = block_element.furniture
        if ancestor and _is_own_heading(block_element, ancestor):
            ancestor = ancestor.parent.furniture
        return flags_by_element[ancestor]

    return [is_boilerplate(block.box) for block in blocks]


def _is_own_heading(element: Element, ancestor: Element) -> bool:
    if element.tag in SUBHEADINGS:
        return ancestor.tag == "header" and ancestor.parent.tag in (
            "article",
            "section",
        )
    return element.tag == "h1" and ancestor.parent.claims != 0


def _in_secondary_article(
    blocks: list[Block], explicit_flags: list[bool]
) -> list[bool]:
    """Flag blocks in untitled `<article>`s (teasers, replies) if another has a title and body."""
    titled_articles, body_chars = set(), Counter()
    for block, is_boilerplate in zip(blocks, explicit_flags):
        if block.box.article and not is_boilerplate:
            if block.box.tag == "h1":
                titled_articles.add(block.box.article)
            elif block.box.tag not in SUBHEADINGS:
                body_chars[block.box.article] += len(block.text)
    has_main_article = any(
        body_chars[article] >= _MIN_BODY_CHARS for article in titled_articles
    )
    exempt_articles = {None, *titled_articles}
    return [
        has_main_article and block.box.article not in exempt_articles
        for block in blocks
    ]


def _in_trailing_section(blocks: list[Block]) -> list[bool]:
    """Flag blocks from a heading such as "3 Comments" to the end of its parent element.

    The section is not flagged if a regular heading of the same or higher level follows it.
    """
    flags = [False] * len(blocks)
    start = 0
    heading = None
    for index, block in enumerate(blocks):
        element = block.box
        if heading and not heading.parent.holds(element):
            flags[start:index], heading = [True] * (index - start), None
        if element.tag == "h1":
            heading = None
        elif element.tag in SUBHEADINGS and (
            heading is None or element.tag <= heading.tag
        ):
            if not _APPENDIX_HEADING.fullmatch(block.text):
                heading = None
            elif heading is None:
                start, heading = index, element
    if heading:
        flags[start:] = [True] * (len(blocks) - start)
    return flags
