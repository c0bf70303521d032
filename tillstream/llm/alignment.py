"""Bit-parallel edit distance, computing one dynamic programming (DP) column per step (Myers, 1999).

Each column is stored as two bit vectors: ``vp`` and ``vn`` mark vertical deltas of +1 and -1.
Likewise, ``hp`` and ``hn`` mark horizontal deltas, and ``d0`` marks diagonal deltas of zero.
"""

from collections.abc import Iterable, Sequence

_STRIP_COLUMNS = 256
# Unbanded masks are as long as the pattern, so limit how many are held in memory at once.
_INFIX_COLUMNS = 4096


def _match_masks(pattern: Sequence, symbols: Iterable) -> dict:
    """Map each of ``symbols`` to a bitmask of its positions in ``pattern``."""
    masks = dict.fromkeys(symbols, 0)
    for position, symbol in enumerate(pattern):
        if symbol in masks:
            masks[symbol] |= 1 << position
    return masks


def _advance_column(
    vp: int, vn: int, matches: int, row_mask: int, top_delta: int
) -> tuple[int, int]:
    """Compute the next DP column. ``top_delta`` (0 or 1) is the boundary row's horizontal delta."""
    d0 = (((matches & vp) + vp) ^ vp) | matches | vn
    hp = (vn | ~(d0 | vp)) << 1 | top_delta
    hn = (vp & d0) << 1
    return (hn | ~(d0 | hp)) & row_mask, hp & d0 & row_mask


def banded_distance(first: Sequence, second: Sequence, band: int) -> int:
    """Return the exact edit distance if it is at most ``band``, otherwise an upper bound.

    Columns are processed in strips, each restricted to the rows within ``band`` of the diagonal.
    """
    top = bottom = vp = vn = top_distance = 0
    for start in range(0, len(second), _STRIP_COLUMNS):
        strip = second[start : start + _STRIP_COLUMNS]
        rows_dropped = min(max(start - band, 0), bottom) - top
        rows_added = min(start + len(strip) + band, len(first)) - bottom
        vp |= ((1 << rows_added) - 1) << (bottom - top)
        drop_mask = (1 << rows_dropped) - 1
        top_distance += (
            (vp & drop_mask).bit_count() - (vn & drop_mask).bit_count() + len(strip)
        )
        vp, vn = vp >> rows_dropped, vn >> rows_dropped
        top = top + rows_dropped
        bottom = bottom + rows_added

        masks = _match_masks(first[top:bottom], strip)
        row_mask = (1 << (bottom - top)) - 1
        for symbol in strip:
            vp, vn = _advance_column(vp, vn, masks[symbol], row_mask, 1)
    return top_distance + vp.bit_count() - vn.bit_count() + len(first) - bottom


def within_distance(
    first: Sequence, second: Sequence, limit: int, lower_bound: int = 0
) -> bool:
    """Check if the edit distance is at most ``limit``, doubling the band from ``lower_bound``."""
    band = min(max(lower_bound, 16), limit)
    while banded_distance(first, second, band) > limit:
        if band == limit:
            return False
        band = min(2 * band, limit)
    return True


def find_best_infix(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and earliest end offset of the best substring match in ``text``."""
    row_mask = (1 << len(pattern)) - 1
    vp = row_mask
    vn = 0
    best_match = (len(pattern), 0)
    for start in range(0, len(text), _INFIX_COLUMNS):
        strip = text[start : start + _INFIX_COLUMNS]
        masks = _match_masks(pattern, strip)
        for end, symbol in enumerate(strip, start + 1):
            vp, vn = _advance_column(vp, vn, masks[symbol], row_mask, 0)
            best_match = min(best_match, (vp.bit_count() - vn.bit_count(), end))
    return best_match
