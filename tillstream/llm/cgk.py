"""An LSH index for approximate matching of benchmark items within texts.

The CGK embedding is a random walk over a sequence: each step emits the current word, then advances
or stays based on a random bit derived from the step and the word. Two walks that an edit has
misaligned tend to resynchronize, which maps edit distance to Hamming distance (Chakraborty,
Goldenberg and Koucky, 2016). Sampling a few coordinates then gives a locality-sensitive hash (Zhang
and Zhang, "EmbedJoin", 2017). Text windows that share a key with an item are verified by alignment.
"""

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np

from tillstream.llm import arrays
from tillstream.llm.alignment import find_best_infix
from tillstream.llm.characters import ngram_hashes

# Each item is indexed with the largest window size that does not exceed its length.
_WINDOW_BATCH_SIZES = sorted({round(64 / 1.25**step) for step in range(20)})
_COORDINATES = 3
_KEYS_PER_WALK = 6
_WALKS_PER_TABLE = 4
_MAX_TABLES = 128
_WINDOWS_PER_BATCH = 4096
# Maximum words per item used to estimate recall. The remaining windows can only increase it.
_TRIAL_WORDS = 8 * _WINDOW_BATCH_SIZES[-1]

Pair = tuple[int, int]


def embed(windows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute CGK embeddings of each row of ``windows``, one walk per column of ``multipliers``.

    The result has shape (step, walk, window). Each row must end in a 0 sentinel, which a walk
    never advances past.
    """
    positions = np.tile(
        np.arange(len(windows)) * windows.shape[1], (multipliers.shape[1], 1)
    )
    embedded = np.empty((len(multipliers), *positions.shape), np.uint32)
    for emitted, multiplier in zip(embedded, multipliers):
        windows.take(positions, out=emitted, mode="clip")
        positions += emitted * multiplier[:, None] >> 31
    return embedded


def _extract_windows(
    words: np.ndarray, starts: np.ndarray, limits: np.ndarray, size: int
) -> np.ndarray:
    """Return the window at each start as odd 32-bit hashes, zeroed from ``size`` or its limit."""
    positions = starts[:, None] + np.arange(size + 1)
    in_bounds = positions < np.minimum(limits, starts + size)[:, None]
    return (words.take(positions, mode="clip").astype(np.uint32) | 1) * in_bounds


class _HashFilter:
    """A fast membership filter for hashes, with rare false positives and no false negatives."""

    def __init__(self, hashes: np.ndarray):
        self._shift = 64 - 5 - len(hashes).bit_length()
        present = np.zeros(1 << 64 - self._shift, bool)
        present[hashes >> self._shift] = True
        self._bits = np.packbits(present, bitorder="little")

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> self._shift).view(np.int64)
        return (self._bits.take(slots >> 3) >> (slots & 7).astype(np.uint8) & 1).view(
            bool
        )


class _LshTable:
    """An LSH table that keys item windows by coordinates sampled from a few CGK walks."""

    def __init__(self, windows: np.ndarray, rng: np.random.Generator):
        steps = 2 * (windows.shape[1] - 1)
        shape = (_COORDINATES, _KEYS_PER_WALK, _WALKS_PER_TABLE)
        self._coins = rng.integers(
            1 << 32, size=(steps, _WALKS_PER_TABLE), dtype=np.uint32
        )
        # Sample one coordinate from each third of the walk so a key rarely depends on one word.
        strata = np.arange(_COORDINATES)[:, None, None] + rng.random(shape)
        self._steps = (strata * steps / _COORDINATES).astype(int)
        self._factors = rng.integers(1 << 64, size=(*shape, 1), dtype=np.uint64)

        keys, window_ids = [], []
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            sampled = self._sample(windows[start : start + _WINDOWS_PER_BATCH])
            no_padding = sampled.all(axis=0)
            keys.append((sampled * self._factors).sum(axis=0)[no_padding])
            window_ids.append(start + np.nonzero(no_padding)[-1].astype(np.int32))
        order = np.argsort(keys := np.concatenate(keys))
        self._keys = keys[order]
        self._owners = np.concatenate(window_ids)[order]
        self._sieve = _HashFilter(keys)

    def _sample(self, windows: np.ndarray) -> np.ndarray:
        return embed(windows, self._coins)[self._steps, np.arange(_WALKS_PER_TABLE)]

    def collisions(self, windows: np.ndarray) -> np.ndarray:
        """Return each key collision packed as ``query_window_id << 32 | item_window_id``."""
        keys = (self._sample(windows) * self._factors).sum(axis=0).ravel()
        hits = np.flatnonzero(self._sieve.holds(keys))
        starts, stops = (
            self._keys.searchsorted(keys[hits], side) for side in ("left", "right")
        )
        item_window_ids = self._owners[arrays.concat_ranges(starts, stops - starts)]
        return np.repeat(hits % len(windows), stops - starts) << 32 | item_window_ids


def _apply_random_edits(
    words: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``words`` with ``edits`` random substitutions, deletions or insertions."""
    edited = words.tolist()
    new_words = rng.integers(1 << 63, size=edits).tolist()
    for i, word in zip(
        sorted(rng.choice(len(edited), edits, replace=False), reverse=True), new_words
    ):
        edited[i : i + 1] = ([word], [], [word, edited[i]])[word % 3]
    return np.array(edited, np.uint64)


def _generate_trial(
    words: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a bounded-length prefix of an item, randomly edited at its maximum edit rate."""
    prefix = words[:_TRIAL_WORDS]
    return _apply_random_edits(prefix, math.ceil(edits * len(prefix) / len(words)), rng)


class _WindowSizeGroup:
    """LSH tables for items that share a window size. The windows cover each item completely."""

    def __init__(
        self, size: int, items: dict[int, np.ndarray], edits: np.ndarray, recall: float
    ):
        self.size, self.tables = size, []
        segments = [
            (item, offset)
            for item, words in items.items()
            for offset in sorted(
                {*range(0, len(words) - size, size), len(words) - size}
            )
        ]
        self._items, self._offsets = np.array(segments).T
        words = np.concatenate(
            [items[item][offset : offset + size] for item, offset in segments]
        )
        windows = _extract_windows(
            words, np.arange(0, len(words), size), len(words), size
        )

        # Bigram count filter: one of an item's disjoint windows has at most the average number of
        # edits, and each edit breaks at most two bigrams. Positions with fewer known bigrams than
        # that leaves cannot start a match.
        window_edits = max(
            edits[item] // (len(words) // size) for item, words in items.items()
        )
        self._reach = size - 1 + window_edits
        self._pairs_needed = size - 1 - 2 * window_edits

        rng = np.random.default_rng(size)
        trials = rng.choice(list(items), math.ceil(10 / (1 - recall)))
        missed = [
            (item, _generate_trial(items[item], edits[item], rng)) for item in trials
        ]
        bigram_filter = _HashFilter(ngram_hashes(words, 2))
        # Target half the allowed miss rate to leave a margin for sampling error.
        while len(missed) > (1 - recall) / 2 * len(trials):
            if len(self.tables) == _MAX_TABLES:
                raise ValueError(
                    f"A recall of {recall} is out of reach with this many edits."
                )
            self.tables.append(_LshTable(windows, rng))
            trial_words = np.concatenate([edited for _, edited in missed])
            bounds = arrays.sizes_to_bounds([len(edited) for _, edited in missed])
            counts = _cumulative_pair_counts(trial_words, bigram_filter)
            rows, hit_items, _ = self.candidates(
                trial_words, bounds, counts, self.tables[-1:]
            )
            hits = set(zip(rows.tolist(), hit_items.tolist()))
            missed = [
                trial for row, trial in enumerate(missed) if (row, trial[0]) not in hits
            ]

    def candidates(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        bigram_cumsum: np.ndarray,
        tables: list[_LshTable],
    ) -> np.ndarray:
        """Return candidates as three rows: text, item and approximate item start in ``words``."""
        counts = (
            bigram_cumsum[self._reach :][: len(words)] - bigram_cumsum[: len(words)]
        )
        eligible = np.flatnonzero(counts >= self._pairs_needed)
        results = [np.empty((3, 0), int)]
        for batch_start in range(0, len(eligible), _WINDOWS_PER_BATCH):
            starts = eligible[batch_start : batch_start + _WINDOWS_PER_BATCH]
            rows = bounds.searchsorted(starts, "right") - 1
            windows = _extract_windows(words, starts, bounds[rows + 1], self.size)
            pairs = np.unique(
                np.concatenate([table.collisions(windows) for table in tables])
            )
            window, segment = pairs >> 32, pairs & 0xFFFFFFFF
            results.append(
                [
                    rows[window],
                    self._items[segment],
                    starts[window] - self._offsets[segment],
                ]
            )
        return np.concatenate(results, axis=1)


def _cumulative_pair_counts(
    words: np.ndarray, bigram_filter: _HashFilter
) -> np.ndarray:
    """Count the known bigrams before each position, padded for lookups past the last word."""
    counts = arrays.sizes_to_bounds(bigram_filter.holds(ngram_hashes(words, 2)))
    return np.pad(counts, (0, 3 * _WINDOW_BATCH_SIZES[-1]), "edge")


class ItemIndex:
    """An index for matching items, given as word hashes and bounds, within ``edit_rate``.

    LSH tables are added for each window size until items with the maximum allowed number of random
    edits are found at the target ``recall``. Matches with fewer edits have higher recall.
    """

    def __init__(
        self, words: np.ndarray, bounds: np.ndarray, edit_rate: float, recall: float
    ):
        if not (0 <= edit_rate < 0.5 and 0 < recall < 1):
            raise ValueError(
                "The edit rate must lie in [0, 0.5) and the recall in (0, 1)."
            )
        self._words = words
        self._bounds = bounds
        self._pairs = _HashFilter(ngram_hashes(words, 2))
        self.lengths = np.diff(bounds)
        self._edits = np.floor(edit_rate * self.lengths + 1e-9).astype(int)
        by_size = defaultdict(dict)
        for item in np.flatnonzero(self.lengths).tolist():
            size = max(
                size for size in _WINDOW_BATCH_SIZES if size <= self.lengths[item]
            )
            by_size[size][item] = words[bounds[item] : bounds[item + 1]]
        self.classes = [
            _WindowSizeGroup(*group, self._edits, recall) for group in by_size.items()
        ]

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> dict[Pair, Pair]:
        """Map each matching (text, item) to the edit distance and end word of its best match."""
        counts = _cumulative_pair_counts(words, self._pairs)
        candidates = [
            group.candidates(words, bounds, counts, group.tables)
            for group in self.classes
        ]
        candidates = np.concatenate([np.empty((3, 0), int), *candidates], axis=1)
        rows, items, starts = candidates[:, np.lexsort(candidates[::-1])]

        # Merge nearby candidates and verify them as one span, with a margin on both sides.
        is_span_start = arrays.run_start_mask(rows) | arrays.run_start_mask(items)
        is_span_start[1:] |= np.diff(starts) > 3 * self.lengths[items[1:]]
        best_matches = {}
        for first, stop in pairwise([*np.flatnonzero(is_span_start), len(rows)]):
            row, item = int(rows[first]), int(items[first])
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
            span_start = max(starts[first] - len(pattern), bounds[row])
            span_stop = min(starts[stop - 1] + 2 * len(pattern), bounds[row + 1])
            distance, end = find_best_infix(
                pattern, words[span_start:span_stop].tolist()
            )
            match = (distance, int(span_start - bounds[row]) + end)
            if distance <= self._edits[item]:
                best_matches[row, item] = min(
                    best_matches.get((row, item), match), match
                )
        return best_matches
