"""Main text extraction from web pages, using a bidirectional LSTM to label each page's leaf blocks.

See Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model" (2020).
"""

from collections.abc import Iterable
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from screenlens.llm.corpus import map_texts, sanitize_text
from screenlens.llm.lstm import SequenceLabeller
from screenlens.llm.page_blocks import (
    N_FEATURES,
    SECTION_KEYWORDS,
    Block,
    featurize_blocks,
    extract_leaf_blocks,
    encode_path_bits,
)
from screenlens.llm.page_layouts import SyntheticPageGenerator
from screenlens.llm.ragged import sizes_to_offsets

LabelledPage = tuple[list[Block], list[bool]]

_IN_ARTICLE = encode_path_bits("<article")
_IN_BOILERPLATE = encode_path_bits(
    "<nav",
    "<footer",
    "<aside",
    "<form",
    "<dialog",
    *(
        keyword
        for section, keywords in SECTION_KEYWORDS.items()
        if section not in ("article", "header")
        for keyword in keywords
    ),
)
_FILLER_WORDS = [f"word{i}" for i in range(1000)]
_BLOCKS_PER_CHUNK = 4096


def train_block_labeller(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 100_000,
    n_synthetic_pages: int = 1600,
    n_epochs: int = 5,
    labelled_pages: Iterable[tuple[str, set[str]]] = (),
) -> SequenceLabeller:
    """Train a block labeller for these pages using weak supervision, with no manual labels required.

    Samples up to ``max_pages`` pages of at most ``max_page_bytes`` each by a hash of ``html``, and trains on those
    whose markup identifies the article. The training set also includes ``n_synthetic_pages`` pages generated from the
    sample's words in other layouts, and any ``labelled_pages``: pairs of HTML and the texts of its main blocks.
    """
    sample = [
        extract_leaf_blocks(html)
        for html in _sample_pages(pages, max_pages, max_page_bytes)
    ]
    words = [
        word for blocks in sample for block in blocks for word in block.text.split()
    ]
    generator = SyntheticPageGenerator(words + _FILLER_WORDS)
    ground_truth = [
        *labelled_pages,
        *(generator.draw() for _ in range(n_synthetic_pages)),
    ]
    examples = [page for page in map(_label_by_markup, sample) if any(page[1])]
    examples += [
        page for page in (_label_by_text(*pair) for pair in ground_truth) if page[0]
    ]

    labeller = SequenceLabeller(N_FEATURES)
    labeller.fit(
        [featurize_blocks(blocks) for blocks, _ in examples],
        [labels for _, labels in examples],
        n_epochs,
    )
    return labeller


def extract_main_text(pages: DataFrame, labeller: SequenceLabeller) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text``, ``n_chars``, ``n_blocks`` and ``n_main_blocks`` for each row.

    The text consists of the blocks labelled as content, in page order and joined by one space. It is empty for null or
    empty ``html`` and for pages with no content blocks. Pages of any length and depth are parsed in full, and malformed
    markup is repaired. Duplicate rows and null ids or URLs are processed normally, empty input gives empty output, and
    other columns are ignored. No shuffle is required.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        blocks_by_page = [
            extract_leaf_blocks(html) for html in batch["html"].to_pylist()
        ]
        blocks = [block for page in blocks_by_page for block in page]
        offsets = sizes_to_offsets(list(map(len, blocks_by_page)))
        is_main = _predict_main_blocks(labeller, blocks, offsets)
        main_blocks = [
            list(compress(blocks[start:end], is_main[start:end]))
            for start, end in pairwise(offsets)
        ]
        texts = [" ".join(block.text for block in page) for page in main_blocks]
        return [
            batch["page_id"],
            batch["url"],
            texts,
            list(map(len, texts)),
            np.diff(offsets),
            list(map(len, main_blocks)),
        ]

    projected = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    schema = "page_id BIGINT, url STRING, text STRING, n_chars BIGINT, n_blocks BIGINT, n_main_blocks BIGINT"
    return map_texts(projected, extract_batch, schema, column="html")


def _sample_pages(pages: DataFrame, max_pages: int, max_page_bytes: int) -> list[str]:
    """Collect the distinct pages with the lowest hashes. Sorts only hashes to avoid transferring unsampled pages."""
    small_pages = pages.select(sanitize_text("html").alias("html")).filter(
        octet_length("html") <= max_page_bytes
    )
    hashed_pages = small_pages.select(xxhash64("html").alias("ticket"), "html")
    (max_hash,) = (
        hashed_pages.select("ticket")
        .orderBy("ticket")
        .limit(max_pages)
        .agg(F.max("ticket"))
        .first()
    )
    sampled_rows = (
        hashed_pages.filter(col("ticket") <= lit(max_hash)).distinct().collect()
    )
    return [html for _, html in sorted(sampled_rows)]


def _predict_main_blocks(
    labeller: SequenceLabeller, blocks: list[Block], offsets: np.ndarray
) -> list[bool]:
    chunks = [
        blocks[start : start + _BLOCKS_PER_CHUNK]
        for start in range(0, len(blocks), _BLOCKS_PER_CHUNK)
    ]
    embeddings = [labeller.embed(featurize_blocks(chunk)) for chunk in chunks]
    return (
        (labeller.chances(np.concatenate(embeddings), offsets) >= 0.5).tolist()
        if blocks
        else []
    )


def _label_by_markup(blocks: list[Block]) -> LabelledPage:
    return blocks, [
        bool(block.path & _IN_ARTICLE) and not block.path & _IN_BOILERPLATE
        for block in blocks
    ]


def _label_by_text(html: str, main_texts: set[str]) -> LabelledPage:
    blocks = extract_leaf_blocks(html)
    return blocks, [block.text in main_texts for block in blocks]
