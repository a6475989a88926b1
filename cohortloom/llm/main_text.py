"""Main text extraction from web pages, using a conditional random field over each page's sequence of leaf blocks."""

from __future__ import annotations

from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, xxhash64

from cohortloom.functions.names import column
from cohortloom.llm.batches import Columns, add_columns
from cohortloom.llm.block_features import block_features, label_blocks_from_markup
from cohortloom.llm.chain_crf import ChainModel, fit_chain
from cohortloom.llm.html_blocks import Page
from cohortloom.llm.page_layouts import generate_synthetic_pages
from cohortloom.llm.tables import as_utf8_text


def learn_extractor(
    pages: DataFrame,
    html: str = "html",
    main_text: str | None = None,
    max_pages: int = 200,
    max_page_bytes: int = 200_000,
    n_composed: int = 600,
) -> ChainModel:
    """Train on a bounded sample of ``pages``, plus ``n_composed`` synthetic pages covering other common layouts.

    Samples up to ``max_pages`` pages of at most ``max_page_bytes`` by hash. The ``main_text`` column holds the
    expected text, one block per line. If it is omitted or null, labels come from the page's single ``article``
    element. Pages that cannot be labelled are skipped.
    """
    html_col = as_utf8_text(html)
    label_col = column(main_text) if main_text else lit(None)
    rows = pages.select(
        html_col.alias("html"),
        label_col.cast("string").alias("main_text"),
        xxhash64(html_col).alias("draw"),
    )
    rows = rows.filter(octet_length("html") <= max_page_bytes)
    # Rank only the hashes, since a top-N over whole pages would collect a full sample from every task.
    sampled_hashes = rows.select("draw").distinct().orderBy("draw").limit(max_pages)
    sample = (
        rows.join(broadcast(sampled_hashes), "draw")
        .groupBy("html")
        .agg(F.min("main_text"))
        .collect()
    )

    examples = []
    for source, text in [*sorted(sample), *generate_synthetic_pages(n_composed)]:
        page, lines = Page(source), set((text or "").split("\n"))
        labels = (
            label_blocks_from_markup(page)
            if text is None
            else [block.text in lines for block in page.blocks]
        )
        if labels:
            examples.append((block_features(page), labels))
    return fit_chain(examples)


def extract_main_text(
    pages: DataFrame, model: ChainModel, html: str = "html"
) -> DataFrame:
    """Add ``text``: the blocks of each full page that the model classifies as main text, one per line.

    Character references are decoded, and whitespace within a block, including ``br``, collapses to one space. Null
    pages, empty pages and pages without an article give an empty string. Pages are processed independently, without a
    shuffle, so duplicates are preserved and empty input gives empty output. An existing ``text`` column is
    overwritten; all others pass through.
    """

    def extract(source: str | None) -> str:
        page = Page(source or "")
        return "\n".join(
            block.text
            for block in compress(page.blocks, model.decode(block_features(page)))
        )

    def extract_batch(sources: pa.Array) -> Columns:
        return [list(map(extract, sources.to_pylist()))]

    return add_columns(pages, [as_utf8_text(html)], extract_batch, "text string")
