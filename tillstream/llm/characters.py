"""Vectorized character classification, word tokenization and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import sizes_to_bounds, flatten_bytes, mix64, concat_ranges

SYMBOL, LETTER, DIGIT, BLANK = range(4)

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)


def decode(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 into code points and the byte offsets of their boundaries."""
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def build_class_table(code_points: np.ndarray) -> np.ndarray:
    """Build a character class lookup table covering Latin-1 and the given code points."""
    covered = np.append(np.arange(256), np.unique(code_points[code_points > 255]))
    characters = pa.array(map(chr, covered.tolist()), pa.string())
    table = np.full(covered[-1] + 1, SYMBOL, np.uint8)
    table[covered[np.asarray(pc.utf8_is_numeric(characters))]] = DIGIT
    table[covered[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    table[np.intersect1d(covered, WHITE_SPACE)] = BLANK
    return table


class Words(NamedTuple):
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` delimits each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) >> 3
        offsets = np.repeat(self.starts, chunk_counts) + 8 * concat_ranges(
            0, chunk_counts
        )
        remaining = (np.repeat(self.ends, chunk_counts) - offsets).view(np.uint64)
        word_bytes = chunks[offsets] << (64 - 8 * np.minimum(remaining, 8))
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(mix64(mix64(word_bytes) + remaining))
        )
        return np.diff(prefix_sums[sizes_to_bounds(chunk_counts)])


def split_words(texts: pa.Array, *, symbols: bool = True) -> Words:
    """Split texts on whitespace, and also on symbols if ``symbols`` is False."""
    data, text_bounds = flatten_bytes(texts)
    code_points, offsets = decode(data)
    table = build_class_table(code_points)
    in_word = (
        table != BLANK if symbols else (table == LETTER) | (table == DIGIT)
    ).take(code_points)

    # Whether a word continues across each character boundary.
    word_continues = np.zeros(len(code_points) + 1, bool)
    word_continues[1:-1] = in_word[:-1] & in_word[1:]
    word_continues[np.searchsorted(offsets, text_bounds)] = False
    starts = offsets[np.flatnonzero(in_word & ~word_continues[:-1])]
    ends = offsets[np.flatnonzero(in_word & ~word_continues[1:]) + 1]
    return Words(data, starts, ends, np.searchsorted(starts, text_bounds))


def word_hashes(
    texts: pa.Array, *, symbols: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased words and the bounds of each text within them."""
    words = split_words(pc.utf8_lower(texts), symbols=symbols)
    return words.hashes(), words.bounds


def ngram_hashes(symbols: np.ndarray, order: int) -> np.ndarray:
    """Return the hash of each n-gram of length ``order``, indexed by start position."""
    count = max(len(symbols) - order + 1, 0)
    hashes = np.full(count, order, np.uint64)
    for offset in range(order):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += symbols[offset : offset + count]
    return mix64(hashes)


def ngrams(
    symbols: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and bounds of each row's n-grams. Rows shorter than ``order`` have none."""
    counts = np.maximum(np.diff(bounds) - order + 1, 0)
    return ngram_hashes(symbols, order)[
        concat_ranges(bounds[:-1], counts)
    ], sizes_to_bounds(counts)
