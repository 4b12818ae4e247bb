"""Main text extraction from web pages, using a minimum cut to remove boilerplate.

A linear classifier scores each text block with its log-odds of being content, which sets the
capacity of its source or sink edge. Consecutive blocks and sibling blocks are connected by edges
whose weights decay with tree distance. Max-flow then finds the minimum-cost labelling, so a short
line in an article is kept while a long one among menus is dropped. Pages are independent, so
extraction takes a single pass with no shuffle.

The classifier needs no manual labels: it is trained on pages whose markup identifies the article.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log, sumprod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.batches import apply_in_chunks
from paysentry.llm.html_blocks import TextBlock, Element, parse_blocks
from paysentry.llm.min_cut import solve_min_cut
from paysentry.llm.paired_logistic import logistic
from paysentry.llm.relations import hash_bucket
from paysentry.llm.texts import sanitize_text

# Tags and id/class/role keywords that mark a region as article or boilerplate (page furniture).
_ARTICLE_TAGS = frozenset(["article", "main"])
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer footer header"
    " legal masthead menu modal nav navbar navigation newsletter notice pagination popup promo"
    " related replies reply search share sidebar social sponsor sponsored subscribe widget".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"blockquote", "p", "pre"}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LENGTH_SATURATION_CHARS = 400
# Log-odds are quantised to integer multiples of this unit so the max-flow is exact.
_COST_UNIT = 0.01

# Features available with or without semantic markup, in `_extract_block_features` order.
_BLOCK_FEATURES = ("bias", "length", "link_share", "prose", "parent_share")
_FITTING_STEPS = 200


@dataclass(frozen=True)
class BlockWeights:
    """Classifier weights, in log-odds, for block features that each range from 0 to 1.

    Attributes:
        bias: intercept applied to every block.
        length: log of the text length, saturating at 400 characters.
        link_share: fraction of the block's text that is inside links.
        prose: the block is a paragraph, heading, quotation or preformatted text.
        parent_share: fraction of the page's non-link text in the block and its siblings.
        in_article: the block is inside the page's marked article.
        beside_article: the page has a marked article and the block is outside it.
        in_furniture: the block is inside boilerplate such as a menu, advert, form or comment.
        neighbours: penalty for labelling two consecutive sibling blocks differently.
        siblings: penalty for labelling a block differently from its previous sibling.
    """

    bias: float = -3.0
    length: float = 3.0
    link_share: float = -5.0
    prose: float = 1.0
    parent_share: float = 2.0
    in_article: float = 4.0
    beside_article: float = -3.0
    in_furniture: float = -12.0
    neighbours: float = 1.0
    siblings: float = 0.5


def fit_block_weights(
    pages_df: DataFrame, sample_pages: int = 1_000, prior_strength: float = 0.05
) -> BlockWeights:
    """Fit the block classifier by logistic regression on pages with a marked article.

    Training uses a bounded, deduplicated sample of about `sample_pages` pages, selected by a hash
    of `html`. Weights are regularised towards their defaults by `prior_strength` per block. Returns
    the defaults if no sampled page has a marked article, including when the input is empty.
    """

    def build_examples(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [*map(_build_training_examples, htmls.to_pylist())],
            pa.list_(pa.list_(pa.float64())),
        )

    html = sanitize_text("html").alias("html")
    is_sampled = hash_bucket("html", max(1, pages_df.count())) < sample_pages
    sample_df = pages_df.select(html).filter(is_sampled).distinct()
    examples_df = sample_df.select(
        F.explode(
            apply_in_chunks(build_examples, F.col("html"), "array<array<double>>")
        )
    )
    example_counts = sorted(examples_df.groupBy("col").count().collect())
    if not example_counts:
        return BlockWeights()

    matrix = np.array([[*example, count] for example, count in example_counts])
    features = matrix[:, :-2]
    labels = matrix[:, -2]
    sample_weights = matrix[:, -1] / matrix[:, -1].sum()
    weights = prior = np.array(
        [getattr(BlockWeights, name) for name in _BLOCK_FEATURES]
    )
    # Use an upper bound on the Hessian so that steps never overshoot.
    hessian_bound = (
        features.T * sample_weights
    ) @ features / 4 + prior_strength * np.eye(len(prior))
    for _ in range(_FITTING_STEPS):
        errors = sample_weights * (logistic(features @ weights) - labels)
        gradient = features.T @ errors + prior_strength * (weights - prior)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return replace(
        BlockWeights(), **dict(zip(_BLOCK_FEATURES, weights.tolist(), strict=True))
    )


def with_main_text(
    pages_df: DataFrame, weights: BlockWeights = BlockWeights()
) -> DataFrame:
    """Add `text`: the content blocks of `html` in document order, separated by blank lines.

    Character references are decoded. Whitespace and line breaks in a block collapse to one space.

    Null, empty or all-boilerplate pages yield an empty string. There is no limit on page length or
    nesting depth. A block is dropped if both labels cost the same. Duplicate rows get identical
    text. An existing `text` column is overwritten and all others are preserved. Empty input returns
    an empty DataFrame.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_main_text(html, weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    return pages_df.withColumn(
        "text", apply_in_chunks(extract, sanitize_text("html"), "string")
    )


def _extract_main_text(html: str, weights: BlockWeights) -> str:
    blocks, elements = parse_blocks(html)
    article, boilerplate = _find_regions(blocks, elements)
    scores = [
        round(log_odds / _COST_UNIT)
        for log_odds in _log_odds(blocks, article, boilerplate, weights)
    ]
    edges = [
        (a, b, round(cost / _COST_UNIT))
        for a, b, cost in _pairwise_edges(blocks, boilerplate, weights)
    ]
    labelled = zip(blocks, solve_min_cut(scores, edges), strict=True)
    return "\n\n".join(block.text for block, is_content in labelled if is_content)


def _build_training_examples(html: str) -> list[list[float]]:
    """Return each block's features and label.

    Rounding to one decimal place limits the number of distinct examples to a few thousand.
    """
    blocks, elements = parse_blocks(html)
    article, _ = _find_regions(blocks, elements)
    labels = [float(block.element in article) for block in blocks]
    examples = zip(
        _extract_block_features(blocks, furniture=set()), labels, strict=True
    )
    return (
        [[*(round(x, 1) for x in features), label] for features, label in examples]
        if any(labels)
        else []
    )


def _log_odds(
    blocks: list[TextBlock],
    article: set[Element],
    furniture: set[Element],
    weights: BlockWeights,
) -> list[float]:
    outside_weight = weights.beside_article * any(
        block.element in article for block in blocks
    )
    feature_weights = [getattr(weights, name) for name in _BLOCK_FEATURES]
    return [
        sumprod(feature_weights, features)
        + (weights.in_article if block.element in article else outside_weight)
        + weights.in_furniture * (block.element in furniture)
        for block, features in zip(
            blocks, _extract_block_features(blocks, furniture), strict=True
        )
    ]


def _extract_block_features(
    blocks: list[TextBlock], furniture: set[Element]
) -> Iterator[tuple[float, ...]]:
    chars_by_parent = Counter()
    for block in blocks:
        if block.element not in furniture:
            chars_by_parent[block.element.parent] += len(block.text) * (
                1 - block.link_share
            )
    total_chars = max(1, chars_by_parent.total())
    for block in blocks:
        yield (
            1.0,
            min(1.0, log(len(block.text), _LENGTH_SATURATION_CHARS)),
            block.link_share,
            float(block.element.tag in _PROSE_TAGS),
            chars_by_parent[block.element.parent] / total_chars,
        )


def _find_regions(
    blocks: list[TextBlock], elements: list[Element]
) -> tuple[set[Element], set[Element]]:
    """Return the page's article elements and its boilerplate elements.

    For `h1`, `main`, the first `article` and their ancestors, boilerplate markers are ignored if
    the element wraps most of the text, is the article itself, or is the article's own header.
    Article tags take precedence over id, class and role keywords.
    """
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text)
    headline_containers = {
        element for element in elements if element.tag in ("h1", "main")
    }
    headline_containers.update(
        [element for element in elements if element.tag == "article"][:1]
    )
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]
        if element in headline_containers:
            headline_containers.add(element.parent)

    article_by_tag = set()
    article_by_name = set()
    boilerplate = set()
    for element in elements:
        is_root = element.tag in ("html", "body")
        keywords = (
            set()
            if is_root
            else {word.lower() for word in _NAME_WORD.findall(element.names)}
        )
        markers = (keywords & _BOILERPLATE_NAMES) | ({element.tag} & _BOILERPLATE_TAGS)
        in_tagged_article = element.parent in article_by_tag
        in_named_article = element.parent in article_by_name
        if element in headline_containers:
            is_article_header = markers == {"header"} and (
                in_tagged_article or in_named_article
            )
            is_wrapper = (
                element.tag != "header" and 2 * char_counts[element] > char_counts[None]
            )
            is_article = element.tag in _ARTICLE_TAGS and bool(
                keywords & _ARTICLE_NAMES
            )
            markers = (
                set() if is_article_header or is_wrapper or is_article else markers
            )
        if markers or element.parent in boilerplate:
            boilerplate.add(element)
            continue
        if in_tagged_article or element.tag in _ARTICLE_TAGS:
            article_by_tag.add(element)
        if in_named_article or keywords & _ARTICLE_NAMES:
            article_by_name.add(element)
    return article_by_tag or article_by_name, boilerplate


def _pairwise_edges(
    blocks: list[TextBlock], furniture: set[Element], weights: BlockWeights
) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges between consecutive blocks and between sibling blocks.

    Edges never cross a marked boilerplate boundary, so adverts don't penalise adjacent content.
    """
    is_boilerplate = [block.element in furniture for block in blocks]
    last_sibling_idx = {}
    for idx, block in enumerate(blocks):
        if idx and is_boilerplate[idx - 1] == is_boilerplate[idx]:
            yield idx - 1, idx, weights.neighbours * 2 / max(2, block.steps)
        sibling_key = block.element.parent, is_boilerplate[idx]
        if sibling_key in last_sibling_idx:
            yield last_sibling_idx[sibling_key], idx, weights.siblings
        last_sibling_idx[sibling_key] = idx
