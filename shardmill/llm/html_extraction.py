"""Extract the main text of web pages with a conditional random field over their leaf blocks.

Pages can be labelled manually by supplying their main text. Pages that wrap their article in a landmark tag
are labelled automatically, so a crawl can serve as its own training set. Each labelled page is used twice,
once with its markup features masked, so the model generalizes to pages without semantic markup.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, arrow_udf, col, xxhash64

from shardmill.llm.block_features import (
    FEATURES,
    extract_block_features,
    labels_from_markup,
)
from shardmill.llm.chain_crf import ChainCrf, Chains
from shardmill.llm.columns import AliasedColumns
from shardmill.llm.dom_blocks import Page, parse_page
from shardmill.llm.sampling import bounded_sample

# The initial weights favour the same label for adjacent blocks, especially within the same page region.
UNTRAINED_MODEL = ChainCrf(
    np.array(list(FEATURES.values())), np.array([0.2, 1.5])[:, None, None] * np.eye(2)
)
LANDMARK = r"(?i)<(?:article|main)[\s>]"

_CHAIN_BLOCKS = 32
_CHAINS_PER_PAGE = 3


def fit_extractor(
    pages: DataFrame,
    *,
    main_text_column: str | None = None,
    max_pages: int = 500,
    prior: ChainCrf = UNTRAINED_MODEL,
    prior_weight: float = 0.05,
) -> ChainCrf:
    """Train on at most ``max_pages`` distinct labelled pages, sampled by the hash of their ``html``.

    If ``main_text_column`` is set, labels come from its non-null values. Otherwise, pages with a landmark tag
    are labelled from their markup. Pages are split into chains of 32 blocks, and at most ``3 * max_pages`` chains
    are used. Weights are regularized towards ``prior``, so training on a single site does not make the model
    forget markup that the site lacks. ``prior_weight`` is the regularization strength per chain. Returns the
    prior if there are no labelled pages.
    """
    if main_text_column:
        labelled = pages.select(
            "html", col(main_text_column).alias("main_text")
        ).dropna()
    else:
        labelled = pages.filter(col("html").rlike(LANDMARK)).selectExpr(
            "html", "string(NULL) AS main_text"
        )
    chains = bounded_sample(labelled, max_pages).mapInArrow(
        _build_labelled_chains,
        "features array<long>, ties array<boolean>, labels array<boolean>",
    )
    sample = chains.orderBy(xxhash64(*chains.columns)).take(
        _CHAINS_PER_PAGE * max_pages
    )
    return (
        prior.trained(Chains.of(sample), prior_weight * len(sample))
        if sample
        else prior
    )


def extract_main_text(
    pages: DataFrame, model: ChainCrf, separator: str = " "
) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` classified as main text, joined in page order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. Rows are
    processed independently. Pages that are null, empty or have no main text get an empty ``text``.
    """

    def extract_main_blocks(html: str | None) -> list[str]:
        page = parse_page(html)
        return [
            block.text
            for block, is_main in zip(
                page.blocks, model.decode(*extract_block_features(page))
            )
            if is_main
        ]

    @arrow_udf("array<string>")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_blocks(html.as_py()) for html in batch), pa.list_(pa.string())
        )

    aliased = AliasedColumns(pages)
    return aliased.restore(
        aliased.rows, text=array_join(extract(aliased["html"]), separator)
    )


def _build_labelled_chains(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chains = [
            chain
            for row in batch.to_pylist()
            for chain in _page_to_chains(parse_page(row["html"]), row["main_text"])
        ]
        if chains:
            yield pa.RecordBatch.from_pylist(chains)


def _page_to_chains(page: Page, main_text: str | None) -> Iterator[dict[str, list]]:
    with_markup = extract_block_features(page)
    without_markup = extract_block_features(page, use_markup=False)
    labels = (
        labels_from_markup(with_markup[0])
        if main_text is None
        else _labels_from_text(page, main_text)
    )
    for features, ties in (with_markup, without_markup):
        for start in range(0, len(labels or ()), _CHAIN_BLOCKS):
            span = slice(start, start + _CHAIN_BLOCKS)
            yield {
                "features": features[span],
                "ties": ties[span],
                "labels": labels[span],
            }


def _labels_from_text(page: Page, main_text: str) -> list[bool]:
    """Label blocks by greedily matching them, in order, against the known main text."""
    target_text = " ".join(main_text.split()) + " "
    offset = 0
    labels = []
    for block in page.blocks:
        labels.append(target_text.startswith(f"{block.text} ", offset))
        offset += (len(block.text) + 1) * labels[-1]
    return labels
