"""Main text extraction from web pages using a conditional random field (CRF) over leaf blocks.

A labelled page has ``html`` and ``main_text``, the content blocks joined by blank lines. The CRF
learns from these which blocks to keep, and Viterbi decoding selects them in unseen pages.
"""

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, lit, pmod, xxhash64

from tilth.llm import crf
from tilth.llm.block_features import (
    collect_ancestor_features,
    extract_block_features,
    headline,
)
from tilth.llm.ftrl import Example, Ftrl
from tilth.llm.html_blocks import Page, parse_page

OPTIMISER = Ftrl(rate=0.3, smoothing=1.0, l1=0.05, l2=1.0, epochs=4)
TRAINING_PAGES = 6000

_BLOCK_SEPARATOR = "\n\n"
# Size of the hashed feature space. Each feature has a weight for each of the four transitions.
_N_FEATURES = 2**16


@lru_cache(maxsize=2**14)
def _hash_feature(name: str) -> int:
    return zlib.crc32(name.encode()) % _N_FEATURES


class _ChainFeatures:
    """Hashed features of a page's blocks. State features score only the block's own label."""

    def __init__(self, page: Page):
        block_features = extract_block_features(page)
        names = [
            name
            for state, transition in block_features
            for name in (*transition, *state)
        ]
        counts = np.array(
            [(len(transition), len(state)) for state, transition in block_features]
        )
        self._is_own = np.repeat(np.tile([False, True], len(counts)), counts.ravel())
        self._block = np.repeat(np.arange(len(counts)), counts.sum(axis=1))
        self._starts = np.searchsorted(self._block, np.arange(len(counts)))
        feature_ids = np.fromiter(map(_hash_feature, names), np.int64, len(names))
        self.features, self._feature = np.unique(feature_ids, return_inverse=True)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute the chain's transition scores from the weights of its features."""
        terms = weights.astype(float).take(self._feature, axis=0)
        terms[self._is_own, 2:] = terms[self._is_own, :2]
        return np.add.reduceat(terms, self._starts)

    def gradient(self, labels: list[int], weights: np.ndarray) -> np.ndarray:
        """Compute the loss gradient for ``labels`` with respect to the chain's feature weights."""
        terms = crf.loss_gradient(self.scores(weights), labels)[self._block]
        terms[self._is_own, :2] += terms[self._is_own, 2:]
        terms[self._is_own, 2:] = 0
        return np.column_stack(
            [np.bincount(self._feature, column) for column in terms.T]
        )


def _label_blocks(page: Page, main_text: str) -> list[int]:
    """Label the blocks that make up the main text, preferring adjacent blocks among duplicates."""
    targets = [" ".join(part.split()) for part in main_text.split(_BLOCK_SEPARATOR)]
    texts = [block.text for block in page.blocks]
    unique_texts = set(texts)
    targets = [text for text in targets if text in unique_texts]
    # Scan forward to the earliest block that completes the match, then label backwards from it.
    n_matched = end = 0
    for index, text in enumerate(texts):
        if n_matched < len(targets) and text == targets[n_matched]:
            n_matched, end = n_matched + 1, index + 1
    labels = [0] * len(texts)
    for index in reversed(range(end)):
        if n_matched and texts[index] == targets[n_matched - 1]:
            labels[index], n_matched = 1, n_matched - 1
    return labels


def _generate_examples(batch: pa.RecordBatch) -> Iterator[Example]:
    for html, main_text in zip(batch["html"], batch["main_text"], strict=True):
        page = parse_page(html.as_py())
        if page.blocks:
            chain = _ChainFeatures(page)
            yield chain.features, partial(
                chain.gradient, _label_blocks(page, main_text.as_py())
            )


def sample_pages(pages: DataFrame, sample_size: int = TRAINING_PAGES) -> DataFrame:
    """Sample about ``sample_size`` distinct rows by ``html`` hash, or all if there are fewer."""
    n_pages = max(pages.count(), 1)
    sampled = pages.filter(pmod(xxhash64("html"), lit(n_pages)) < sample_size)
    return sampled.filter(isnotnull("html")).distinct()


def train(
    labelled_pages: DataFrame,
    sample_size: int = TRAINING_PAGES,
    optimiser: Ftrl = OPTIMISER,
) -> np.ndarray:
    """Fit the CRF weights on a sample of about ``sample_size`` distinct labelled pages.

    Rows with null ``html`` or ``main_text`` are dropped. A model trained on no rows keeps no blocks.
    """
    pages = sample_pages(
        labelled_pages.select("html", "main_text").dropna(), sample_size
    )
    return optimiser.fit(pages, _generate_examples, (_N_FEATURES, 4))


def _extract_article_text(html: str) -> str | None:
    page = parse_page(html)
    headline_index = headline(page)
    article = None if headline_index is None else page.blocks[headline_index].element
    while article and article.tag != "article":
        article = article.parent
    if not article:
        return None
    ancestor_features = collect_ancestor_features(page)
    content_elements = {article}
    for element in page.elements:
        if element.parent in content_elements and ancestor_features[element][1] in (
            "body",
            ancestor_features[article][1],
        ):
            content_elements.add(element)
    return _BLOCK_SEPARATOR.join(
        block.text
        for index, block in enumerate(page.blocks)
        if index == headline_index
        or (block.element in content_elements and block.link_share < 0.7)
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Derive weak labels for pages whose headline is inside an ``article`` element.

    The main text is that element's content, excluding links, forms, asides and other boilerplate.
    """

    @arrow_udf("string")
    def extract_article_texts(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article_text(html.as_py() or "") for html in htmls], pa.string()
        )

    return pages.select("html", extract_article_texts("html").alias("main_text"))


def main_text(html: str | None, weights: np.ndarray) -> str:
    """Return the blocks the CRF labels as content, in page order and joined by blank lines."""
    page = parse_page(html or "")
    if not page.blocks:
        return ""
    chain = _ChainFeatures(page)
    labels = crf.viterbi(chain.scores(weights[chain.features]))
    return _BLOCK_SEPARATOR.join(block.text for block in compress(page.blocks, labels))


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace the ``text`` column with the main text of each page's full ``html``.

    The text is empty if the page is null or has no main text. No rows are shuffled, added or dropped.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), broadcast_weights.value) for html in htmls],
            pa.string(),
        )

    return pages.withColumn("text", extract_text("html"))
