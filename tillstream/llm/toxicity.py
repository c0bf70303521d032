"""A toxicity classifier that compares how well two zstandard dictionaries compress a text.

Nearly all words in a toxic document are ordinary (non-toxic), so dictionaries trained on full
documents would differ mostly by noise. Instead, the ordinary dictionary is trained on ordinary
passages, and the toxic one on toxic documents with the words common to both classes removed. The
toxic dictionary falls back on the ordinary content, so benign text compresses equally under both.

Text is compressed in windows of a few words. The bytes saved by the toxic dictionary are bucketed
into levels, each with a calibrated weight of evidence. The probability is computed from three
features: total evidence, evidence of the most toxic passage, and high-confidence window count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.characters import split_words
from tillstream.llm.frames import score_texts
from tillstream.llm.supervision import NUM_FOLDS, Calibration, sample_labelled_documents
from tillstream.session import materialize_as_table

_WINDOW_WORDS = 8
# Minimum bytes saved for a window to reach each successive evidence level.
_THRESHOLDS = np.array([2, 4, 5, 6, 8])
# At this level and above, savings rarely come from a partial-word match.
_HIGH_CONFIDENCE_LEVEL = 3
# Prevents a short window from being stored uncompressed and ensures its last word is searched.
_PADDING = "#" * 32

_ORDINARY_BYTES, _ORDINARY_SEGMENT = 1 << 17, 64
_TOXIC_BYTES, _TOXIC_SEGMENT = 1 << 16, 200
_PASSAGE_WORDS = 160
# Lift in toxic text and log-likelihood ratio that a word must exceed to be discriminative.
_MIN_LIFT, _MIN_SIGNIFICANCE = 6, 8
_STEM_LENGTH = 4


def _words(texts: pa.Array) -> pa.Array:
    """Split each text into a list of lowercase words without punctuation.

    Each word gets a hash suffix of four uppercase letters. A whole-word match then saves clearly
    more bytes than a benign word that happens to contain all or part of an insult.
    """
    words = split_words(pc.utf8_lower(texts), symbols=False)
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    word_bytes = arrays.binary_array(words.data, offsets).take(
        np.arange(0, len(offsets) - 1, 2)
    )
    hash_letters = words.hashes().astype("<u4").view(np.uint8) % 26 + ord("A")
    suffixes = arrays.binary_array(hash_letters, np.arange(0, len(hash_letters) + 1, 4))
    suffixed_words = pc.binary_join_element_wise(word_bytes, suffixes, b"")
    return arrays.list_array(suffixed_words.cast(pa.string()), words.bounds)


def _compressed_lengths(
    windows: zstandard.BufferWithSegments, dict_content: bytes
) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=5,
        hash_log=19,
        chain_log=19,
        window_log=20,
    )
    # Load as raw content so the dictionary's entropy tables cannot bias the comparison.
    dictionary = zstandard.ZstdCompressionDict(
        dict_content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return np.fromiter(map(len, compressor.multi_compress_to_buffer(windows)), np.int64)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Trained compression dictionaries for the ordinary and toxic classes."""

    ordinary: bytes
    toxic: bytes

    def levels(self, word_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's level (savings thresholds reached) and each text's window bounds."""
        bounds = arrays.sizes_to_bounds(word_lists.value_lengths().to_numpy())
        window_counts = -(-np.diff(bounds) // _WINDOW_WORDS)
        if not window_counts.any():
            return np.empty(0, np.int8), arrays.sizes_to_bounds(window_counts)
        starts = np.repeat(
            bounds[:-1], window_counts
        ) + _WINDOW_WORDS * arrays.concat_ranges(0, window_counts)
        window_words = arrays.list_array(
            word_lists.flatten(), np.append(starts, bounds[-1])
        )
        padded = pc.binary_join_element_wise(
            "", pc.binary_join(window_words, " "), _PADDING, " "
        )

        data, offsets = arrays.flatten_bytes(padded)
        segments = np.column_stack([offsets[:-1], np.diff(offsets)])
        windows = zstandard.BufferWithSegments(data, segments.tobytes())
        baseline_lengths = _compressed_lengths(windows, self.ordinary)
        savings = baseline_lengths - _compressed_lengths(
            windows, self.toxic + self.ordinary
        )
        return _THRESHOLDS.searchsorted(savings, "right").astype(
            np.int8
        ), arrays.sizes_to_bounds(window_counts)


def _train_dictionary(
    passages: Iterable[list[str]], dict_size: int, segment_size: int
) -> bytes:
    samples = [f" {' '.join(words)} ".encode() for words in passages if words]
    if len(samples) < 8 or sum(map(len, samples)) < 8 * segment_size:
        # Not enough data to train a dictionary, so use the raw samples.
        return b"".join(samples)[-dict_size:]
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=segment_size, d=6, split_point=1.0, steps=1
    )
    return dictionary.as_bytes()


def _count_words_and_stems(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``ordinary`` documents containing each word and stem, per fold.

    A stem is counted once per distinct word form in a document, up to eight times.
    """
    bucketed_stems = F.transform(
        "words",
        lambda word: F.concat(
            F.pmod(F.hash(word), F.lit(8)).cast("string"), _stem(word)
        ),
    )
    stems = F.transform(
        F.array_distinct(bucketed_stems), lambda stem: F.substr(stem, F.lit(2))
    )
    words, stems = (
        sample.select(
            "fold",
            "label",
            F.explode(terms).alias("word"),
            F.lit(is_stem).alias("is_stem"),
        )
        for terms, is_stem in ((F.array_distinct("words"), False), (stems, True))
    )
    sums = F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")
    return words.union(stems).groupBy("word", "is_stem", "fold").agg(*sums)


def _stem(word: Column) -> Column:
    return F.left(word, F.lit(_STEM_LENGTH))


def _find_overrepresented_words(counts: DataFrame) -> DataFrame:
    """Return the words overrepresented in toxic documents, with their G-test ``significance``."""
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    sums = [F.sum(name).alias(name) for name in ("toxic", "ordinary")]
    total_toxic, total_ordinary = (total or 1 for total in counts.agg(*sums).first())
    pooled_rate = (toxic + ordinary) / (total_toxic + total_ordinary)
    significance = sum(
        count * F.log(F.greatest(count, F.lit(1)) / (pooled_rate * total))
        for count, total in ((toxic, total_toxic), (ordinary, total_ordinary))
    )
    lift = (toxic / total_toxic) / ((ordinary + 0.5) / total_ordinary)
    overrepresented = counts.groupBy("word").agg(*sums).filter(lift > _MIN_LIFT)
    return overrepresented.select("word", significance.alias("significance"))


def _select_discriminative_words(counts: DataFrame, max_words: int) -> list[str]:
    """Select the words most indicative of toxic text. A rare form can qualify through its stem."""
    is_significant = F.col("significance") > _MIN_SIGNIFICANCE

    def collect_top_terms(df: DataFrame, condition: Column) -> list[str]:
        ranked = (
            _find_overrepresented_words(df)
            .filter(condition)
            .orderBy(F.desc("significance"), "word")
        )
        return [row.word for row in ranked.limit(max_words).collect()]

    stems = _word_list(collect_top_terms(counts.filter("is_stem"), is_significant))
    has_significant_stem = F.array_contains(stems, _stem(F.col("word")))
    return collect_top_terms(
        counts.filter("NOT is_stem"), is_significant | has_significant_stem
    )


def _word_list(words: Iterable[str]) -> Column:
    return F.split(F.lit(" ".join(sorted(words))), " ")


def _train_dictionaries(
    sample: DataFrame, counts: DataFrame, max_passages: int, max_words: int
) -> CompressionDictionaries:
    toxic_words = set(_select_discriminative_words(counts, max_words))

    def sample_passages(df: DataFrame, words: Column) -> Iterator[list[str]]:
        passages = df.select("doc_id", F.array_join(words, " ").alias("passage"))
        sampled = passages.orderBy(F.xxhash64("doc_id", "passage")).limit(max_passages)
        return (row.passage.split() for row in sampled.collect())

    toxic_passages = sample_passages(
        sample.filter("label = 1"), F.array_intersect("words", _word_list(toxic_words))
    )
    starts = F.explode(F.sequence(F.lit(1), F.size("words") + 1, F.lit(_PASSAGE_WORDS)))
    exploded_df = sample.filter("label = 0").withColumn("start", starts)
    ordinary_passages = sample_passages(
        exploded_df, F.slice("words", F.col("start"), _PASSAGE_WORDS)
    )
    ordinary_passages = (
        [word for word in words if word not in toxic_words]
        for words in ordinary_passages
    )
    return CompressionDictionaries(
        _train_dictionary(ordinary_passages, _ORDINARY_BYTES, _ORDINARY_SEGMENT),
        _train_dictionary(toxic_passages, _TOXIC_BYTES, _TOXIC_SEGMENT),
    )


def _weights_of_evidence(levels: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each level's toxic-to-ordinary log-likelihood ratio, forced to be non-decreasing."""
    counts = np.zeros((2, len(_THRESHOLDS) + 1))
    np.add.at(counts, (labels, levels), 1)
    proportions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) + 2 / (
        len(levels) + 1
    )
    return np.maximum.accumulate(np.log(proportions[1] / proportions[0]))


def _extract_features(
    levels: np.ndarray, bounds: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Return each text's max passage evidence, total evidence and high-confidence count, arcsinh-scaled."""
    scores = evidence[levels]
    max_scores = [
        arrays.find_max_subarray(scores[start:stop])[2]
        for start, stop in pairwise(bounds)
    ]
    sums = [
        arrays.row_sums(values, bounds)
        for values in (scores, levels >= _HIGH_CONFIDENCE_LEVEL)
    ]
    return np.arcsinh(np.column_stack([max_scores, *sums]))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier, at most 200 kB in size."""

    dictionaries: CompressionDictionaries
    evidence: np.ndarray
    calibration: Calibration

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in a batch."""
        levels, bounds = self.dictionaries.levels(_words(texts))
        return self.calibration.probabilities(
            _extract_features(levels, bounds, self.evidence)
        )

    def score(self, text: Column | str) -> Column:
        """Return a column with the toxicity probability of the full text, regardless of length.

        The score depends only on the text, so identical texts score the same. Text that is NULL or
        contains no words has no windows and gets the baseline probability for zero evidence.
        """
        return score_texts(self.probabilities, text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 16_000,
    max_bytes: int = 1 << 25,
    max_passages: int = 4096,
    max_words: int = 8192,
) -> ToxicityModel:
    """Fit a classifier to ``labels`` (1 = toxic) on a sample capped at ``max_rows`` and ``max_bytes``.

    Each dictionary is trained on at most ``max_passages`` passages from that sample. The toxic
    dictionary uses only the ``max_words`` most discriminative words.

    See :func:`sample_labelled_documents` for edge-case handling. Evidence weights and probabilities
    are calibrated out-of-fold. With no training examples, no text is classified as toxic.
    """
    sample = sample_labelled_documents(documents, labels, max_rows, max_bytes)
    words = F.arrow_udf(_words, "array<string>")("text")
    sample = materialize_as_table(sample.withColumn("words", words).drop("text"))
    counts = materialize_as_table(_count_words_and_stems(sample))

    def train(is_train: Column) -> CompressionDictionaries:
        return _train_dictionaries(
            sample.filter(is_train), counts.filter(is_train), max_passages, max_words
        )

    def score_held_out_fold(fold: int) -> pa.Table:
        is_train = F.col("fold") != fold
        dictionaries = train(is_train)

        @F.arrow_udf("array<byte>")
        def compute_window_levels(word_lists: pa.Array) -> pa.Array:
            return arrays.list_array(*dictionaries.levels(word_lists))

        scored_df = sample.filter(~is_train).withColumn(
            "levels", compute_window_levels("words")
        )
        return scored_df.drop("words").toArrow()

    examples = pa.concat_tables(map(score_held_out_fold, range(NUM_FOLDS))).sort_by(
        "doc_id"
    )
    targets = examples["label"].to_numpy()
    weights = examples["weight"].to_numpy()
    levels, bounds = arrays.flatten_lists(examples["levels"].combine_chunks())
    evidence = _weights_of_evidence(levels, np.repeat(targets, np.diff(bounds)))
    calibration = Calibration.fit(
        _extract_features(levels, bounds, evidence), targets, weights, default=0
    )
    return ToxicityModel(train(F.lit(True)), evidence, calibration)
