"""Byte-level BPE: encode text to token ids and offsets, and decode ids back to bytes.

Text is split into pre-tokens by :mod:`tillstream.llm.pretokens`. Each batch's pre-tokens are
deduplicated and looked up in a per-worker cache. BPE merges run only on cache misses, and a
gather maps the resulting ids back to every occurrence.
"""

import base64
import heapq
import json
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstream.llm import arrays
from tillstream.llm.frames import cache_per_worker, select_clean_text
from tillstream.llm.pretokens import split_pretokens

# A cached pre-token takes about 200 bytes of a worker's memory.
_CACHED_PRETOKENS = 1 << 18
_MAX_CACHED_PRETOKEN_BYTES = 64

# Tokenizer files map these bytes to their own code points, and the rest to U+0100 and above.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_REMAPPED_BYTES = {
    byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - _VISIBLE_BYTES))
}

Merger = Callable[[bytes], list[int]]


def merge_pairs(pretoken: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the lowest-rank adjacent pair, leftmost first, until no pair is in the vocabulary.

    A heap over a linked list of tokens keeps this O(n log n) in the pre-token length.
    """
    if pretoken in ranks:
        return [ranks[pretoken]]
    size, get_rank = len(pretoken), ranks.get
    next_start = [*range(1, size + 2)]
    prev_start = [*range(-1, size)]
    pair_heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pretoken[start : start + 2])) is not None
    ]
    heapq.heapify(pair_heap)
    while pair_heap:
        _, start, end = heapq.heappop(pair_heap)
        middle = next_start[start]
        if middle and next_start[middle] == end:
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            left, right = prev_start[start], next_start[end]
            if left >= 0 and (rank := get_rank(pretoken[left:end])) is not None:
                heapq.heappush(pair_heap, (rank, left, end))
            if right <= size and (rank := get_rank(pretoken[start:right])) is not None:
                heapq.heappush(pair_heap, (rank, start, right))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return ids


class RankFile:
    """A ``.tiktoken`` vocabulary, loaded on the driver so executors do not need the file."""

    specials = ()

    def __init__(self, path: str):
        fields = Path(path).read_bytes().split()
        self.ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some single byte.")
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        # Unknown ids map to null: either the trailing sentinel entry or a gap in the ranks.
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.large_binary()
        )

    def merger(self) -> Merger:
        """Return a function that encodes a pre-token to token ids."""
        return lambda pretoken: merge_pairs(pretoken, self.ranks)

    def tokens(self, ids: np.ndarray) -> pa.Array:
        """Return the token bytes for each id, or null for unknown ids."""
        unk_index = len(self._tokens) - 1
        return self._tokens.take(
            np.where((ids >= 0) & (ids < unk_index), ids, unk_index).astype("i4")
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or contains an unknown id."""
        ids, bounds = arrays.flatten_lists(id_lists)
        tokens = self.tokens(ids)
        data, offsets = arrays.flatten_bytes(tokens.fill_null(b""))
        is_valid = arrays.row_sums(np.asarray(tokens.is_null()), bounds) == 0
        indices = pa.array(
            np.arange(len(is_valid)), mask=~is_valid | np.asarray(id_lists.is_null())
        )
        return arrays.binary_array(data, offsets[bounds]).take(indices)


class TokenizerFile:
    """A byte-level ``.json`` vocabulary that delegates merges to the ``tokenizers`` library.

    As in that library, literal occurrences of an added token are encoded as that token. Files
    whose ids could depend on context beyond a single pre-token are rejected.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer.")
        self.specials = {
            token["content"].encode(): token["id"] for token in added_tokens
        }

    def merger(self) -> Merger:
        """Return a function that encodes a pre-token to token ids."""
        tokenize = Tokenizer.from_str(self._content).model.tokenize

        def encode_pretoken(pretoken: bytes) -> list[int]:
            if pretoken in self.specials:
                return [self.specials[pretoken]]
            remapped_text = pretoken.decode("latin-1").translate(_REMAPPED_BYTES)
            return [token.id for token in tokenize(remapped_text)]

        return encode_pretoken


Vocabulary = RankFile | TokenizerFile


class Encoder:
    """Executor-side batch text encoder with a bounded pre-token cache."""

    def __init__(self, vocabulary: Vocabulary, capacity: int = _CACHED_PRETOKENS):
        self._specials = tuple(vocabulary.specials)
        self._merge = vocabulary.merger()
        self._capacity = capacity
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the row offsets that delimit them."""
        pretokens, bounds = split_pretokens(texts, self._specials)
        dict_array = pretokens.dictionary_encode()
        cache_get = self._cache.get
        packed_ids = [
            cache_get(key) or self._learn(key)
            for key in arrays.as_list(dict_array.dictionary)
        ]
        data, offsets = arrays.flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_array.indices)
        )
        return data.view(np.int32), offsets[bounds] // 4

    def _learn(self, pretoken: bytes) -> bytes:
        packed_ids = array("i", self._merge(pretoken)).tobytes()
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_BYTES:
            if len(self._cache) >= self._capacity:
                # Frequent pre-tokens tend to be cached early, so evict the newest entries.
                for _ in range(self._capacity // 4 + 1):
                    self._cache.popitem()
            self._cache[pretoken] = packed_ids
        return packed_ids


def encode_documents(
    documents: DataFrame,
    vocabulary: RankFile,
    *,
    offsets: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text`` without special tokens, returning ``doc_id`` and ``ids``.

    ``offsets`` adds each token's starting UTF-8 byte offset, so any token span can be mapped back
    to the source text. ``decoded`` adds the bytes reconstructed from the ids alone.

    NULL or empty text yields an empty id list. Rows with a NULL or duplicate ``doc_id`` are
    encoded normally, and other columns are ignored.
    """
    get_encoder = cache_per_worker(documents.sparkSession, lambda: Encoder(vocabulary))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            ids, bounds = get_encoder().encode(batch["text"])
            columns = {"doc_id": batch["doc_id"], "ids": arrays.list_array(ids, bounds)}
            if offsets:
                _, starts = arrays.flatten_bytes(vocabulary.tokens(ids))
                relative_offsets = starts[:-1] - np.repeat(
                    starts[bounds[:-1]], np.diff(bounds)
                )
                columns["offsets"] = arrays.list_array(
                    relative_offsets.astype(np.int32), bounds
                )
            if decoded:
                columns["decoded"] = vocabulary.decode(columns["ids"])
            yield pa.record_batch(columns)

    extra_fields = ", offsets array<int>" * offsets + ", decoded binary" * decoded
    return select_clean_text(documents).mapInArrow(
        encode_batches, f"doc_id long, ids array<int>{extra_fields}"
    )


def decode_documents(encoded_df: DataFrame, vocabulary: RankFile) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    The output is binary because a token sequence may end mid-character. It is NULL if the list
    is NULL or contains a NULL or unknown id. Other columns are ignored.
    """

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return encoded_df.select("doc_id", decode("ids").alias("decoded"))


def round_trip_digests() -> list[Column]:
    """Return ``n_tokens`` and SHA-256 digests of the comma-joined ``ids`` and of ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
