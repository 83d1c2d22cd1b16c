"""Extract the main text of web pages by removing boilerplate that repeats across a host's pages.

Each page's visible text is converted to a token stream. The streams of a host's distinct pages are concatenated, and
a suffix array groups all occurrences of each long substring. This gives every token a page frequency: the highest
page count of any substring that covers it. High-frequency tokens are boilerplate, and the runs between them are
kept. Markup is then used to filter out what repetition cannot detect, such as comments and ads that appear only once.

Large hosts are split into slices of pages, each with its own suffix array. Counts are summed across slices by packed
hash before classification, so the result does not depend on the slicing. Only hashes are shuffled, never text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.llm.arrays import (
    hash_columns,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    unpack,
)
from trialmill.llm.documents import sanitize_text
from trialmill.llm.exchange import with_corpus_counts
from trialmill.llm.lots import BlockedRows
from trialmill.llm.page_blocks import (
    ContentRank,
    best_content_rank,
    extract_visible_blocks,
)
from trialmill.llm.suffix_array import build_suffix_array
from trialmill.llm.tasks import Columns, map_batches, store

# "fenced" marks a boundary before the token that no substring may cross. "is_main" tokens pass the markup filter.
_FLAGS = "fenced", "opens_block", "is_main", "in_article"
_TOKEN_DTYPE = np.dtype(
    [
        ("symbol", "<u8"),
        ("words", "<u4"),
        ("chars", "<u4"),
        *[(flag, "?") for flag in _FLAGS],
    ]
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_PAGES_SCHEMA = (
    "page_id bigint, url string, host string, tokens array<string>, stream binary"
)
_REMOVALS_SCHEMA = "page bigint, covered array<int>, n_removed_chars bigint"


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying substrings of ``min_words`` words as boilerplate. A page's rarest ones are exempt.

    A substring on at least ``min_pages`` distinct pages and ``min_share`` of its host's pages is template text, and is
    removed at any position. Rarer repeats, such as rotating notices, are removed as whole blocks before and after the
    page's content. They need twice the median page frequency of that content, so near-duplicate pages count as one.

    Articles quote each other, so only whole blocks are removed inside article markup. These must appear on at least
    ``min_article_share`` of the host's pages and make up less than half of the article.

    Each suffix array covers about ``slice_pages`` of a host's pages, or fewer if they exceed ``slice_tokens`` tokens.
    """

    min_words: int = 6
    min_pages: int = 3
    min_share: float = 0.5
    min_article_share: float = 0.8
    slice_pages: int = 256
    slice_tokens: int = 1 << 17


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_removed_chars`` (repeated text only) for each row of ``pages``.

    Blocks are joined with a single space. Null or empty ``html`` yields empty text, and long pages are not truncated.
    Pages with identical text count once, so duplicate rows are not mistaken for boilerplate. A page whose URL is null
    or has no host is not compared with other pages. Null ids are passed through, empty input returns no rows, and
    other columns are ignored.
    """
    url = F.col("url").cast("string")
    host = F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)).alias("host")
    input_df = pages.select(
        F.col("page_id").cast("bigint"), url, host, sanitize_text("html").alias("html")
    )
    parsed = map_batches(
        input_df, partial(_parse_pages, rules.min_words), _PAGES_SCHEMA
    )
    parsed = BlockedRows(
        parsed.withColumn("page", F.xxhash64("host", "stream")), "pages"
    )
    comparable_df = parsed.rows.filter((F.col("host") != "") & (F.length("stream") > 0))
    removals_df = store(_find_removals(comparable_df, rules), "removals")

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("tokens") - 1), "covered"
    )
    retained_tokens = F.when(
        F.size("covered") > 0,
        F.transform(retained_indices, lambda index: F.col("tokens")[index]),
    )
    text = F.array_join(retained_tokens.otherwise(F.col("tokens")), " ").alias("text")
    joined_df = parsed.with_verdicts(removals_df, "page").fillna(0, "n_removed_chars")
    return joined_df.select("page_id", "url", text, "n_removed_chars")


def _parse_pages(min_words: int, batch: pa.RecordBatch) -> Columns:
    main_tokens, streams = [], []
    for html, host in zip(
        batch["html"].to_pylist(), batch["host"].fill_null("").to_pylist()
    ):
        tokens, seed = list(
            _tokenize(extract_visible_blocks(html), min_words)
        ), xxhash.xxh3_64_intdigest(host.encode())
        stream = [
            (
                xxhash.xxh3_64_intdigest(text.encode(), seed),
                text.count(" ") + 1,
                len(text),
                *flags,
            )
            for text, *flags in tokens
        ]
        main_tokens.append([text for text, _, _, is_main, _ in tokens if is_main])
        streams.append(np.array(stream, _TOKEN_DTYPE).tobytes())
    return batch["page_id"], batch["url"], batch["host"], main_tokens, streams


def _tokenize(
    blocks: list[tuple[ContentRank, str]], min_words: int
) -> Iterator[tuple[str, bool, bool, bool, bool]]:
    """Yield each token with its ``_FLAGS``. Long blocks outside articles are split into words; others are one token.

    Long blocks get a boundary on each side, so an adjacent repeat cannot absorb a common first or last word.
    """
    after_boundary = True
    main_rank = best_content_rank(blocks)
    for rank, block in blocks:
        is_long = block.count(" ") + 1 >= min_words
        in_article = rank in (ContentRank.ARTICLE, ContentRank.DOUBTED_ARTICLE)
        for i, token in enumerate(
            block.split(" ") if is_long and not in_article else [block]
        ):
            yield token, i == 0 and (
                after_boundary or is_long
            ), i == 0, rank == main_rank, in_article and rank == main_rank
        after_boundary = is_long


def _find_removals(parsed_df: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Return the main-token indices to remove (``covered``) and the boilerplate length for each affected ``page``."""
    streams_df = store(
        parsed_df.select(F.xxhash64("host").alias("site"), "page", "stream").distinct(),
        "streams",
    )
    n_pages = F.count("*")
    n_tokens = F.sum(F.length("stream")) / _TOKEN_DTYPE.itemsize
    n_slices = F.ceil(
        F.greatest(n_pages / rules.slice_pages, n_tokens / rules.slice_tokens)
    )
    sites_df = store(
        streams_df.groupBy("site").agg(
            n_pages.alias("site_pages"), n_slices.alias("slices")
        ),
        "sites",
    )
    sliced_df = streams_df.join(sites_df, "site").withColumn(
        "slice", F.pmod("page", "slices")
    )
    return with_corpus_counts(
        sliced_df.withColumnRenamed("stream", "text"),
        partial(_find_repeated_substrings, rules),
        _REMOVALS_SCHEMA,
        unit=["site", "slice"],
    )


def _find_repeated_substrings(rules: BoilerplateRules, pages: pa.RecordBatch):
    """Return substring hashes to count globally, and a callback that computes removals from those counts.

    Hashes are emitted once per page, and only for hosts with multiple slices. Token hashes are seeded by host,
    so several hosts can share one suffix array.
    """
    tokens, offsets = unpack(pages["text"], _TOKEN_DTYPE)
    symbols = tokens["symbol"].copy()
    page_indices = offsets_to_row_indices(offsets)
    starts, ends, group_offsets = _long_substrings(symbols, tokens, rules.min_words)
    is_first_on_page = np.zeros(len(starts), bool)
    is_first_on_page[
        run_offsets(offsets_to_row_indices(group_offsets), page_indices[starts])[:-1]
    ] = True
    n_pages = row_sums(is_first_on_page, group_offsets)
    first_starts = starts[group_offsets[:-1]]
    first_ends = ends[group_offsets[:-1]]
    symbol_columns = [
        symbols.take(first_starts + step, mode="clip")
        * (first_starts + step < first_ends)
        for step in range(rules.min_words)
    ]
    is_partial = pages["slices"].to_numpy()[page_indices[first_starts]] > 1

    def compute_removals(totals: np.ndarray) -> Columns:
        n_pages[is_partial] = totals[lengths_to_offsets(n_pages[is_partial])[:-1]]
        counts = np.repeat(n_pages, np.diff(group_offsets))
        page_freq = np.zeros(len(tokens), np.int64)
        for step in range(rules.min_words):
            in_bounds = starts + step < ends
            page_freq[starts[in_bounds] + step] = np.maximum(
                page_freq[starts[in_bounds] + step], counts[in_bounds]
            )
        page_inputs = zip(
            np.split(tokens, offsets[1:-1]),
            np.split(page_freq, offsets[1:-1]),
            pages["site_pages"].tolist(),
        )
        is_removed = np.concatenate(
            [_is_boilerplate(*page, rules) for page in page_inputs]
        )
        main_offsets = lengths_to_offsets(tokens["is_main"])
        is_removed_main = is_removed & tokens["is_main"]
        removed_indices = (main_offsets[:-1] - main_offsets[offsets[page_indices]])[
            is_removed_main
        ].astype(np.int32)
        removed_by_page = pa.ListArray.from_arrays(
            lengths_to_offsets(is_removed_main)[offsets].astype(np.int32),
            removed_indices,
        )
        n_chars = row_sums((tokens["chars"] + 1) * is_removed, offsets)
        return (
            pages["page"].filter(n_chars > 0),
            removed_by_page.filter(n_chars > 0),
            n_chars[n_chars > 0],
        )

    return (
        np.repeat(hash_columns(symbol_columns), n_pages * is_partial),
        compute_removals,
    )


def _long_substrings(
    symbols: np.ndarray, tokens: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Find the shortest substring of at least ``min_words`` words starting at each token.

    Returns starts, ends and the offsets of each group of equal substrings. A longer repeat is a union of these.
    """
    word_offsets = lengths_to_offsets(tokens["words"])
    boundaries = np.append(np.flatnonzero(tokens["fenced"]), len(tokens))
    starts, lcp = build_suffix_array(symbols)
    ends = np.searchsorted(word_offsets, word_offsets[starts] + min_words)
    # Suffixes with a common prefix are adjacent in the suffix array.
    group_ids = np.cumsum(lcp < ends - starts)
    valid_indices = np.flatnonzero(
        ends <= boundaries[np.searchsorted(boundaries, starts, side="right")]
    )
    order = valid_indices[np.lexsort((starts[valid_indices], group_ids[valid_indices]))]
    return starts[order], ends[order], run_offsets(group_ids[order])


def _is_boilerplate(
    tokens: np.ndarray, page_freq: np.ndarray, site_pages: int, rules: BoilerplateRules
) -> np.ndarray:
    """Return a boilerplate mask for one page. ``page_freq`` is 0 for tokens that no long substring covers."""

    def meets_threshold(share: float) -> np.ndarray:
        return page_freq >= max(
            rules.min_pages, math.ceil(round(share * site_pages, 6))
        )

    if page_freq.max() < 2:
        return np.zeros(len(tokens), bool)
    word_counts = tokens["words"]
    in_article = tokens["in_article"]
    is_template = meets_threshold(rules.min_share) & (
        page_freq > page_freq[page_freq > 0].min()
    )
    is_candidate = ~is_template & (page_freq > 0)
    block_ids = np.cumsum(tokens["opens_block"])
    median_freq = np.quantile(
        page_freq[is_candidate],
        0.5,
        weights=word_counts[is_candidate],
        method="inverted_cdf",
    )
    content_blocks = block_ids[
        in_article if in_article.any() else is_candidate & (page_freq < 2 * median_freq)
    ]
    is_removed = (
        is_template
        | (page_freq > 1)
        & ((block_ids < content_blocks[0]) | (block_ids > content_blocks[-1]))
    ) & ~in_article
    is_article_template = meets_threshold(rules.min_article_share) & in_article
    return (
        is_removed | is_article_template
        if 2 * word_counts[is_article_template].sum() < word_counts[in_article].sum()
        else is_removed
    )
