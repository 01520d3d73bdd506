"""Main text extraction from web pages, removing menus, adverts, notices, forms and comments."""

from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.llm.arrays import iter_string_batches
from oilwake.llm.block_labeller import BlockLabeller
from oilwake.llm.corpus import bounded_sample
from oilwake.llm.html_blocks import extract_leaf_blocks
from oilwake.llm.page_layouts import (
    LabelledPage,
    label_by_markup,
    generate_synthetic_pages,
)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a ``text`` column with all ``html`` blocks labelled as content, joined by single spaces.

    Character references are decoded, whitespace is collapsed, and malformed markup is parsed on a
    best-effort basis. No shuffle is needed. Null or empty pages give an empty string. Each row is
    processed independently, including duplicates. An existing ``text`` column is replaced, other
    columns pass through, and empty input gives an empty result.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        texts = [
            text
            for batch in iter_string_batches(htmls)
            for text in extract_main_text_batch(batch, labeller)
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", F.arrow_udf(extract, "string")(F.make_valid_utf8("html"))
    )


def extract_main_text_batch(htmls: list[str], labeller: BlockLabeller) -> list[str]:
    pages = [extract_leaf_blocks(html) for html in htmls]
    return [
        " ".join(block.text for block in compress(blocks, labels))
        for blocks, labels in zip(pages, labeller.label(pages))
    ]


def bootstrap_pages(
    pages: DataFrame,
    max_pages: int = 200,
    max_bytes: int = 262_144,
    n_synthetic: int = 2000,
) -> list[LabelledPage]:
    """Build labelled training pages from an unannotated crawl.

    Samples up to ``max_pages`` pages of at most ``max_bytes`` by ``page_id`` and derives labels from
    semantic markup where present. The sampled text is also used to generate ``n_synthetic`` pages
    with other layouts, so that the labeller generalises to pages without that markup.
    """
    small_pages = pages.select("page_id", "html").filter(
        F.octet_length("html") <= max_bytes
    )
    sample = bounded_sample(small_pages, F.col("page_id"), max_pages).collect()
    parsed_pages = [extract_leaf_blocks(row.html) for row in sample]
    labelled_pages = [
        (blocks, labels)
        for blocks in parsed_pages
        if any(labels := label_by_markup(blocks))
    ]
    texts = [block.text for blocks in parsed_pages for block in blocks]
    return [*labelled_pages, *generate_synthetic_pages(texts, n_synthetic)]
