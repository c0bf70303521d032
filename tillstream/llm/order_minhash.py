"""Order MinHash sketches of word sequences, and near-duplicate verification within a bounded group.

A text is represented as a sequence of word shingles (k-mers), each made unique by its occurrence
number. A sketch selects the smallest few under a random permutation and keeps them in text order,
so two texts collide only if they share both content and ordering (Marcais et al.,
"Locality-sensitive hashing for the edit distance", 2019).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillstream.llm import arrays
from tillstream.llm.alignment import within_distance
from tillstream.llm.characters import ngrams

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


def label_occurrences(kmers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its zero-based occurrence number within its row."""
    row_keys = (
        kmers
        + arrays.mix64(np.arange(len(bounds)))[arrays.bounds_to_row_indices(bounds)]
    )
    order = np.argsort(row_keys, kind="stable")
    occurrence_numbers = np.empty(len(kmers), np.uint64)
    occurrence_numbers[order] = arrays.positions_in_runs(row_keys[order])
    return arrays.mix64(kmers + occurrence_numbers)


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detection with a given similarity threshold and false negative rate.

    Similarity is 1 minus the edit distance between two shingle sequences, normalised by the length
    of the longer one. Each sketch contains ``sampled`` k-mers. The number of sketches is chosen so
    that a pair exactly at ``threshold`` is missed with a probability of about ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sampled: int = 3
    miss_chance: float = 1e-4

    def __post_init__(self):
        fractions_valid = 0 < self.threshold < 1 and 0 < self.miss_chance < 1
        if not fractions_valid or min(self.shingle_words, self.sampled) < 1:
            raise ValueError(f"Unusable settings: {self}")

    @property
    def sketch_count(self) -> int:
        """The number of sketches per text."""
        min_jaccard = self.threshold / (2 - self.threshold)
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(min_jaccard**self.sampled))
        )

    def sketches(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sketch hashes and their row bounds. Rows with no shingles have no sketches."""
        kmers, bounds = ngrams(words, bounds, self.shingle_words)
        labelled_kmers = label_occurrences(kmers, bounds)
        has_kmers = np.diff(bounds) > 0
        high_bits = labelled_kmers & _HIGH_32_BITS_MASK
        positions = np.arange(len(kmers), dtype=np.uint64)
        seeds = arrays.mix64(np.arange(1, self.sketch_count + 1)) | 1
        hashes = np.tile(seeds, (np.count_nonzero(has_kmers), 1))
        for i, seed in enumerate(seeds):
            # Pack the rank (high 32 bits) and position (low 32 bits) so one minimum returns both.
            packed_ranks = high_bits * seed + positions
            min_positions = []
            for _ in range(self.sampled):
                min_positions.append(
                    np.minimum.reduceat(packed_ranks, bounds[:-1][has_kmers])
                    & ~_HIGH_32_BITS_MASK
                )
                packed_ranks[min_positions[-1]] |= _HIGH_32_BITS_MASK
            for indices in np.sort(min_positions, axis=0):
                hashes[:, i] = arrays.mix64(hashes[:, i] + labelled_kmers[indices])
        return hashes.ravel().view(np.int64), arrays.sizes_to_bounds(
            has_kmers * self.sketch_count
        )

    def allowed_edits(self, kmer_counts: np.ndarray) -> np.ndarray:
        """Return the maximum near-duplicate edit distance, given the longer sequence's length."""
        return np.floor((1 - self.threshold) * kmer_counts + 1e-6).astype(np.int64)

    def spanning_links(
        self, words: np.ndarray, bounds: np.ndarray, cluster_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield pairs of ``cluster_ids`` that form a spanning forest of the near-duplicate graph.

        The traversal expands from one cluster and compares only against unvisited rows. An exact
        filter prunes pairs that share too few k-mers; the remaining pairs are verified by alignment.
        """
        kmers, bounds = ngrams(words, bounds, self.shingle_words)
        labelled_kmers = label_occurrences(kmers, bounds)
        sizes = np.diff(bounds)
        _, codes, doc_freqs = np.unique(
            labelled_kmers, return_inverse=True, return_counts=True
        )
        singleton_counts = arrays.row_sums(doc_freqs[codes] == 1, bounds)
        unvisited = np.flatnonzero(
            (singleton_counts <= self.allowed_edits(sizes)) & (sizes > 0)
        )
        unvisited = unvisited[np.argsort(singleton_counts[unvisited], kind="stable")]

        in_current_row = np.zeros(len(doc_freqs), bool)
        frontier = []
        new_clusters = set(cluster_ids[unvisited[:1]].tolist())
        while len(unvisited):
            if new_clusters:
                is_reached = np.isin(cluster_ids[unvisited], list(new_clusters))
                frontier = unvisited[is_reached][::-1].tolist() + frontier
                unvisited = unvisited[~is_reached]
                unvisited_codes = codes[
                    arrays.concat_ranges(bounds[unvisited], sizes[unvisited])
                ]
                unvisited_bounds = arrays.sizes_to_bounds(sizes[unvisited])
                new_clusters = set()
            row = frontier.pop()
            row_slice = slice(bounds[row], bounds[row + 1])
            in_current_row[codes[row_slice]] = True
            max_sizes = np.maximum(sizes[unvisited], sizes[row])
            min_edits = max_sizes - arrays.row_sums(
                in_current_row.take(unvisited_codes), unvisited_bounds
            )
            in_current_row[codes[row_slice]] = False
            max_edits = self.allowed_edits(max_sizes)
            candidates = np.column_stack([unvisited, max_edits, min_edits])[
                min_edits <= max_edits
            ]
            for other, *edit_bounds in candidates.tolist():
                if cluster_ids[other] not in new_clusters and within_distance(
                    kmers[row_slice].tolist(),
                    kmers[bounds[other] : bounds[other + 1]].tolist(),
                    *edit_bounds,
                ):
                    new_clusters.add(cluster_ids[other])
                    yield cluster_ids[row], cluster_ids[other]
            if not frontier and not new_clusters:
                new_clusters = set(cluster_ids[unvisited[:1]].tolist())
