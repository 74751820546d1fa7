"""Main text extraction from web pages using the line-block distribution (Chen, 2010).

Stripping the markup turns a page into a list of lines. Block length is the text length summed over a sliding window
of lines. It rises sharply where the article starts and drops to zero in the blank lines and links that follow it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from earshot.llm.frames import with_batch_columns
from earshot.llm.markup import Line, strip_markup

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 120


def compute_block_lengths(lengths: Sequence[int], window: int) -> list[int]:
    """Return the total length of the ``window`` lines starting at each line."""
    prefix_sums = [0, *accumulate(lengths)]
    return [
        prefix_sums[min(start + window, len(lengths))] - prefix_sums[start]
        for start in range(len(lengths))
    ]


def find_dense_regions(
    block_lengths: Sequence[int], surge: int
) -> Iterator[tuple[int, int]]:
    """Yield the half-open line range of each run of non-zero block lengths that reaches the ``surge`` threshold."""
    start = 0
    for has_text, run in groupby(block_lengths, bool):
        lengths = list(run)
        if has_text and max(lengths) >= surge:
            yield start, start + len(lengths)
        start += len(lengths)


def _drop_link_lists(lines: Sequence[Line]) -> Iterator[str]:
    """Yield a region's non-empty lines, dropping leading links and link lists but keeping single links after text."""
    runs = groupby((line for line in lines if line.text), lambda line: line.is_link)
    for index, (is_link, run) in enumerate(runs):
        texts = [line.text for line in run]
        if not is_link or (index > 0 and len(texts) == 1):
            yield from texts


def extract_page_text(
    page: str, window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Return the text of the regions that reach the ``surge`` density threshold, or of the densest if none does.

    If the page has an article or main element containing text, regions outside it are excluded.
    """
    lines = strip_markup(page, gap=window)
    lengths = [0 if line.is_link else len(line.text) for line in lines]
    block_lengths = compute_block_lengths(lengths, window)
    content_blocks = [
        block
        for block, line, length in zip(block_lengths, lines, lengths)
        if line.in_content and length
    ]
    regions = find_dense_regions(
        block_lengths, min(surge, max(content_blocks or block_lengths, default=0))
    )
    content_regions = (
        lines[start:end]
        for start, end in regions
        if lines[end - 1].in_content or not content_blocks
    )
    return "\n".join(
        text for region in content_regions for text in _drop_link_lists(region)
    )


def extract_main_text(
    pages: DataFrame, window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD_CHARS
) -> DataFrame:
    """Extract the main content of ``html`` into ``text``, one line per block, and add its length as ``n_chars``.

    Null or empty HTML and pages without an article produce an empty string. Unclosed and unmatched tags are tolerated,
    and runtime is linear in page length. Rows are processed independently, with no deduplication or shuffle.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    def extract_batch(column: pa.Array) -> list[list[str]]:
        decoded_pages = (
            (page or b"").decode(errors="replace")
            for page in column.cast(pa.large_binary()).to_pylist()
        )
        return [[extract_page_text(page, window, surge) for page in decoded_pages]]

    extracted_df = with_batch_columns(
        pages.withColumn("text", col("html")), extract_batch, "text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))
