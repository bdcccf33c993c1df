"""Extract the main text of web pages using a minimum cut over their blocks.

A classifier scores each block with the log odds of being content. The score sets the capacity of the block's edge
from the source (content) or to the sink (boilerplate). Smoothness edges between adjacent blocks, and between
siblings, penalize labelling neighbours differently. The maximum flow then yields the optimal labelling of the whole
page: a short line inside the article is kept, and a long one surrounded by boilerplate is dropped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.batches import add_columns_in_chunks
from starmart.llm.fitting import fit_logistic
from starmart.llm.html_blocks import Element, Page
from starmart.llm.html_features import (
    ARTICLE,
    FURNITURE,
    OUTSIDE,
    PRIOR_WEIGHTS,
    UNMARKED,
    extract_block_features,
)
from starmart.llm.min_cut import find_min_cut
from starmart.llm.sampling import collect_texts
from starmart.llm.tables import sanitize_text_column

# Log-odds offset per zone. The boilerplate offset outweighs all features and neighbours combined.
ZONE_LOG_ODDS = {FURNITURE: -30.0, OUTSIDE: -4.0, UNMARKED: 0.0, ARTICLE: 3.0}
# The cost of a cut between adjacent siblings, halved for each extra step of tree distance, and the
# additional cost of a cut between a block and the previous one with the same parent.
ADJACENCY_COST, SIBLING_COST = 1.5, 0.5

_MAX_TREE_DISTANCE = 8
_UNITS_PER_LOG_ODDS = 100
# L2 penalty towards the prior weights, per training block. This preserves features that few pages have.
_PRIOR_L2_PENALTY = 0.01


def fit_block_weights(
    pages: DataFrame,
    max_rows: int = 1000,
    max_bytes: int = 8 << 20,
    html_column: str = "html",
) -> dict[str, float]:
    """Train the logistic regression block classifier on at most ``max_rows`` pages and ``max_bytes`` in total.

    No annotation is needed: pages with article markup provide weak labels for their blocks, and the weights
    generalize to pages without it. If no sampled page has article markup, returns ``PRIOR_WEIGHTS``.
    """
    features = []
    is_content = []
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    for markup in collect_texts(
        pages.select(sanitize_text_column(html_column).alias("text")),
        max_rows,
        max_bytes,
    )["text"]:
        block_features = extract_block_features(Page(markup.as_py()))
        if ARTICLE in block_features.zones:
            features += block_features.features
            # Link lists and comments inside an article are unmarked, and must not be labelled as content.
            likely_boilerplate = (
                np.array(block_features.features) @ prior + ZONE_LOG_ODDS[ARTICLE] < 0
            )
            is_content += [
                zone == ARTICLE and not excluded
                for zone, excluded in zip(block_features.zones, likely_boilerplate)
            ]
    if not features:
        return dict(PRIOR_WEIGHTS)
    weights = fit_logistic(
        np.array(features),
        np.array(is_content),
        prior,
        _PRIOR_L2_PENALTY * len(features),
    )
    return dict(zip(PRIOR_WEIGHTS, weights.tolist(), strict=True))


def extract_main_text(
    pages: DataFrame, weights: dict[str, float], html_column: str = "html"
) -> DataFrame:
    """Add ``text``, ``n_blocks`` and ``n_kept_blocks`` for each full page, overwriting columns with these names.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and
    reader comments. Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. One ``<br>`` is whitespace, and two end a block. Malformed HTML is parsed on a best-effort basis.
    A null, empty or all-boilerplate page yields an empty string. Duplicate rows get identical results, and empty
    input produces empty output. Ties between labellings are broken in favour of keeping more text.
    """
    weight_vector = np.array([weights[name] for name in PRIOR_WEIGHTS])

    def extract_batch(html_batch: pa.Array) -> list[tuple]:
        return list(
            zip(
                *(
                    _extract_page_text(Page(markup), weight_vector)
                    for markup in html_batch.to_pylist()
                )
            )
        )

    return add_columns_in_chunks(
        pages,
        sanitize_text_column(html_column),
        extract_batch,
        "text string, n_blocks int, n_kept_blocks int",
    )


def _extract_page_text(page: Page, weights: np.ndarray) -> tuple[str, int, int]:
    features, zones = extract_block_features(page)
    log_odds = np.array(features).reshape(-1, len(weights)) @ weights + [
        ZONE_LOG_ODDS[zone] for zone in zones
    ]
    is_content = find_min_cut(
        np.rint(log_odds * _UNITS_PER_LOG_ODDS).astype(int).tolist(),
        _build_smoothness_edges(page, zones),
    )
    content_texts = [block.text for block, keep in zip(page.blocks, is_content) if keep]
    return "\n".join(content_texts), len(page.blocks), len(content_texts)


def _build_smoothness_edges(
    page: Page, zones: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges between blocks, skipping marked boilerplate so that an ad does not split the article."""
    previous, last_by_parent = None, {}
    for i, block in enumerate(page.blocks):
        if zones[i] == FURNITURE:
            continue
        if previous is not None:
            extra_distance = max(
                _tree_distance(page.blocks[previous].element, block.element) - 2, 0
            )
            yield previous, i, round(
                ADJACENCY_COST * _UNITS_PER_LOG_ODDS / 2**extra_distance
            )
        if block.element.parent in last_by_parent:
            yield last_by_parent[block.element.parent], i, round(
                SIBLING_COST * _UNITS_PER_LOG_ODDS
            )
        previous = last_by_parent[block.element.parent] = i


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
