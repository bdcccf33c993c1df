"""Extract markup and layout features for each text block of a page."""

import math
import re
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from starmart.llm.html_blocks import ADVERT_NAMES, Block, Element, Page

# Tags and class, id and role tokens that identify boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion disqus foot footer gdpr header legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo rail recommended related replies reply responses search "
    "share sharing side sidebar signup social sponsor subscribe toolbar topbar widget".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset("p blockquote pre".split())
# Some pages put paragraph text directly inside these elements.
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_NOTICE = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|advertisement|sponsored|subscribe|sign up"
)
# Headings of sections that follow an article, in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"[\W\d]*+(?:(?:reader |user )?comments?|replies|responses|leave a \w+|related(?: articles| posts| stories)?"
    r"|you may also like|most read|kommentare|commentaires|comentarios)[\W\d]*+",
    re.IGNORECASE,
)
_MAX_NOTICE_LENGTH = 300
_SENTENCE_ENDS = tuple('.!?…。！？"”')
# An article candidate must contain the headline or at least this fraction of the page's prose.
_MIN_ARTICLE_SHARE = 0.4
# Prose after a title is treated as a tagline or byline if it is shorter than this.
_MIN_STORY_LENGTH = 120

# Block features and their prior weights: the log odds of being content that each adds before training.
PRIOR_WEIGHTS = {
    "bias": -3.5,
    "length": 2.5,
    "link_share": -7.0,
    "ends_sentence": 0.5,
    "paragraph": 1.0,
    "heading": 0.5,
    "headline": 4.0,
    "before_headline": -2.0,
    "in_densest_element": 3.5,
    "beside_story": -2.5,
    "in_appendix": -15.0,
    "notice": -2.5,
}

FURNITURE, OUTSIDE, UNMARKED, ARTICLE = range(4)


class BlockFeatures(NamedTuple):
    """Per-block feature vectors, in ``PRIOR_WEIGHTS`` order, and zones derived from the markup."""

    features: list[tuple[float, ...]]
    zones: list[int]


def extract_block_features(page: Page) -> BlockFeatures:
    """Compute each block's features and zone. Features do not need article markup, so they work on pages without it."""
    is_boilerplate = _flag_boilerplate_blocks(page)
    in_appendix = _flag_appendix_blocks(page)
    prose_lengths = [
        0.0 if is_boilerplate[i] or in_appendix[i] else _prose_length(block)
        for i, block in enumerate(page.blocks)
    ]
    title_indices = [
        i
        for i, block in enumerate(page.blocks)
        if block.element.tag == "h1" and not is_boilerplate[i]
    ]
    # A heading directly followed by a menu is the site name, not an article title.
    title_indices = [
        i
        for i in title_indices
        if sum(block.link_share > 0.8 for block in page.blocks[i + 1 : i + 4]) < 3
    ]
    article = _find_marked_article(page, prose_lengths, title_indices)
    densest = _find_densest_element(page, prose_lengths, title_indices)
    body = article or densest
    titles_inside = [i for i in title_indices if _contains_block(body, i)]
    titles_before = [i for i in title_indices if i < body.first]
    headline_index = (
        titles_inside[0]
        if titles_inside
        else titles_before[-1] if titles_before else -1
    )
    # Find the lowest common ancestor of the headline and the densest element.
    content_root = densest
    while content_root is not None and not _contains_block(
        content_root, headline_index
    ):
        content_root = content_root.parent

    features, zones = [], []
    for i, block in enumerate(page.blocks):
        text, tag = block.text, block.element.tag
        features.append(
            (
                1.0,
                min(math.log1p(len(text) / 20) / 3, 1.0),
                0.0 if i == headline_index else block.link_share**2,
                text.endswith(_SENTENCE_ENDS),
                tag in _PARAGRAPH_TAGS
                or (
                    tag in _CONTAINER_TAGS
                    and _contains_block(densest, i)
                    and block.link_share < 0.5
                ),
                tag in _HEADINGS,
                i == headline_index,
                i < headline_index,
                _contains_block(densest, i),
                content_root is not None and not _contains_block(content_root, i),
                in_appendix[i],
                len(text) < _MAX_NOTICE_LENGTH and bool(_NOTICE.search(text.lower())),
            )
        )
        zone = (
            UNMARKED
            if article is None
            else (
                ARTICLE
                if _contains_block(article, i) or i == headline_index
                else OUTSIDE
            )
        )
        zones.append(FURNITURE if is_boilerplate[i] else zone)
    return BlockFeatures(features, zones)


def _prose_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _contains_block(element: Element, block: int) -> bool:
    return element.first <= block < element.end


def _flag_boilerplate_blocks(page: Page) -> list[bool]:
    """Flag the blocks that are inside an element marked as boilerplate.

    Boilerplate markers are ignored on page-wide layout wrappers, such as ``<div id="sidebar-layout">``, and for
    headings in the article's own header.
    """
    prefix_sums = [0.0, *accumulate(map(_prose_length, page.blocks))]
    main_ancestors = set()
    title_ancestors = set()
    article_elements = set()
    boilerplate = set()
    article_headers = set()
    for element in reversed(page.elements):
        if (
            element.tag == "main"
            or element in main_ancestors
            or (element.tag == "article" and element in title_ancestors)
        ):
            main_ancestors |= {element, element.parent}
        if element.tag == "h1" or element in title_ancestors:
            title_ancestors.add(element.parent)
    for element in page.elements:
        markers = (element.names & BOILERPLATE_NAMES) | (
            {element.tag} & BOILERPLATE_TAGS
        )
        has_main_content = (
            element in title_ancestors
            and 2 * (prefix_sums[element.end] - prefix_sums[element.first])
            > prefix_sums[-1]
        )
        wraps_layout = (
            element.tag == "body" or element in main_ancestors or has_main_content
        )
        if (
            element.tag in ("article", "main")
            or element.names & ARTICLE_NAMES
            or element.parent in article_elements
        ):
            article_elements.add(element)
        if (
            element.parent not in boilerplate
            and markers == {"header"}
            and element in article_elements
        ):
            article_headers.add(element)
        elif element.parent in boilerplate or (markers and not wraps_layout):
            boilerplate.add(element)
        elif element.parent in article_headers:
            article_headers.add(element)
    containers = (block.element for block in page.blocks)
    return [
        container in boilerplate
        or (container in article_headers and container.tag not in _HEADINGS)
        for container in containers
    ]


def _flag_appendix_blocks(page: Page) -> list[bool]:
    """Flag the blocks in sections that follow some prose and have a heading such as "Comments"."""
    in_appendix, heading, has_prose = [], None, False
    for i, block in enumerate(page.blocks):
        tag = block.element.tag
        if heading is not None and (
            i >= heading.parent.end or (tag in _HEADINGS and tag <= heading.tag)
        ):
            heading = None
        if (
            heading is None
            and has_prose
            and tag in _HEADINGS - {"h1"}
            and _APPENDIX_HEADING.fullmatch(block.text)
        ):
            heading = block.element
        has_prose = has_prose or (tag not in _HEADINGS and block.link_share < 0.5)
        in_appendix.append(heading is not None)
    return in_appendix


def _find_marked_article(
    page: Page, prose_lengths: list[float], title_indices: list[int]
) -> Element | None:
    """Find the element marked up as the article, preferring ``article``, then ``main``, then ``ARTICLE_NAMES``."""
    prefix_sums = [0.0, *accumulate(prose_lengths)]
    candidates = []
    for element in page.elements:
        rank = {"article": 3, "main": 2, "body": 0}.get(
            element.tag, bool(element.names & ARTICLE_NAMES)
        )
        length = prefix_sums[element.end] - prefix_sums[element.first]
        has_title = (
            bool(title_indices)
            and _contains_block(element, title_indices[0])
            and element.end - element.first > 1
        )
        if (
            rank
            and length
            and (
                length >= _MIN_ARTICLE_SHARE * prefix_sums[-1]
                or (has_title and rank > 1)
            )
        ):
            candidates.append(
                ((has_title and rank > 1, rank, length, element.depth), element)
            )
    return (
        max(candidates, key=lambda candidate: candidate[0])[1] if candidates else None
    )


def _find_densest_element(
    page: Page, prose_lengths: list[float], title_indices: list[int]
) -> Element:
    """Find the element with the most prose in its nearest descendants, preferring those where prose follows a title."""
    scores = Counter({page.elements[0]: 0.0})
    for block, length in zip(page.blocks, prose_lengths):
        element = block.element
        container = element if element.end - element.first > 1 else element.parent
        for weight in (1.0, 0.6, 0.3):
            if container is not None:
                scores[container] += weight * length
                container = container.parent
    prefix_sums = [0.0, *accumulate(prose_lengths)]
    preferred = set()
    for title_index in title_indices:
        container = page.blocks[title_index].element.parent
        if (
            container.parent is not None
            and prefix_sums[container.end] - prefix_sums[title_index + 1]
            < _MIN_STORY_LENGTH
        ):
            container = container.parent
        if (
            container.tag != "body"
            and prefix_sums[container.end] - prefix_sums[title_index + 1]
            >= _MIN_STORY_LENGTH
        ):
            preferred.add(container)
    return max(scores, key=lambda element: (element in preferred, scores[element]))
