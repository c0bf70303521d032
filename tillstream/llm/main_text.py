"""Extract the main text of a web page as the contiguous token span with the highest total score.

Words score positive and tags negative, which favors articles, where there are many words and few
tags (Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation", 2009). A word scores p and a tag log p, where p is the fraction of tokens of that
kind inside the content of labelled pages. It is estimated separately for each page region (the
places of :mod:`tillstream.llm.page_layout`); otherwise a long reader comment would outweigh any
tag penalty.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.frames import clean_text
from tillstream.llm.markup import INLINE, LAYOUT, PROSE, Token
from tillstream.llm.page_layout import parse_page

Weights = Mapping[tuple[str, str], float]

_WORD_KINDS = ("words", "link words")
# Prior content probabilities, and their weight as a pseudocount of tokens.
_PRIOR_TOKENS = 20
_PRIOR_BY_PLACE = {"inside": 0.999, "beside": 0.001, "likely": None, "unlikely": 0.02}
_PRIOR_BY_KIND = {
    **{"words": 0.9, "link words": 0.5, "furniture": 0.9, "unshown": 0.9},
    **{
        f"<{closing}{name}>": prior
        for names, prior in (
            (INLINE, 0.97),
            (PROSE, 0.97),
            (LAYOUT, 0.3),
            (["other"], 0.7),
        )
        for name in names
        for closing in ("", "/")
    },
}


def _token_size(token: Token) -> int:
    return token.words if token.kind in _WORD_KINDS else 1


def _quantize_weight(weight: float) -> float:
    """Round away from zero to a binary fraction so that sums are exact and ties are preserved."""
    return math.copysign(math.ceil(abs(weight) * 2**24), weight) / 2**24


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for html, start, end in zip(*batch.to_pydict().values()):
            page = parse_page(html)
            has_offsets = start is not None and end is not None
            if not has_offsets and page.declared is None:
                continue
            # Also use each labelled page to measure how reliable the inferred content range is.
            inferred_regions = page.places(by_markup=False)
            for token, region, inferred_region in zip(
                page.tokens, page.places(), inferred_regions
            ):
                is_content = (
                    start <= token.position < end if has_offsets else region == "inside"
                )
                for region_key in {region, inferred_region}:
                    counts[token.kind, region_key, is_content] += _token_size(token)
    if counts:
        columns = zip(*((*key, count) for key, count in counts.items()))
        yield pa.record_batch(
            [*map(pa.array, columns)], ["kind", "place", "is_content", "amount"]
        )


def fit_weights(
    pages: DataFrame, offset_cols: tuple[str, str] | None = None
) -> Weights:
    """Fit a weight for each token kind and page region from all labelled pages.

    ``offset_cols`` names the two columns holding the content's start and end offsets in ``html``.
    A page without offsets is labelled by its ``article`` or ``main`` element, or skipped if it has
    neither. If no page is labelled, the weights come from the priors alone.
    """
    inputs = pages.select(
        clean_text("html"), *(offset_cols or [F.lit(None).cast("int")] * 2)
    )
    schema = "kind string, place string, is_content boolean, amount long"
    partial_counts = inputs.toDF("html", "start", "end").mapInArrow(
        _count_tokens, schema
    )
    # Safe to collect: token kinds come from a fixed list, so there are at most about 1,000 rows.
    totals = (
        partial_counts.groupBy("kind", "place", "is_content").sum("amount").collect()
    )
    counts = Counter({tuple(key): amount for *key, amount in totals})

    weights = {}
    for kind, kind_prior in _PRIOR_BY_KIND.items():
        for region, region_prior in _PRIOR_BY_PLACE.items():
            positives = counts[kind, region, True]
            negatives = counts[kind, region, False]
            pseudocount = _PRIOR_TOKENS * (region_prior or kind_prior)
            prob = (positives + pseudocount) / (positives + negatives + _PRIOR_TOKENS)
            weights[kind, region] = _quantize_weight(
                prob if kind in _WORD_KINDS else math.log(prob)
            )
    return weights


def extract_page_text(html: str, weights: Weights) -> str:
    """Return the text of a page's highest-scoring token span."""
    page = parse_page(html)
    token_regions = zip(page.tokens, page.places())
    scores = np.array(
        [
            weights[token.kind, region] * _token_size(token)
            for token, region in token_regions
        ]
    )
    start, stop, _ = arrays.find_max_subarray(scores)
    blocks = [[]]
    for token in page.tokens[start:stop]:
        if token.ends_block:
            blocks.append([])
        blocks[-1].append(token.text)
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. The text is empty if the HTML is NULL or has no words
    outside boilerplate. If two spans tie, the first is used. NULL and duplicate ids and URLs pass
    through, and other columns are ignored.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), weights) for html in batch), pa.string()
        )

    return pages.select("page_id", "url", extract(clean_text("html")).alias("text"))
