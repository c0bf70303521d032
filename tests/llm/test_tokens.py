"""Tests for pre-tokenization, BPE, token counts and shards against tiktoken and tokenizers."""

import hashlib
import os
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, create_df, generate_text
from tillstream.llm import queries
from tillstream.llm.bpe import (
    Encoder,
    TokenizerFile,
    decode_documents,
    encode_documents,
)
from tillstream.llm.pretokens import split_pretokens
from tillstream.llm.token_counts import count_tokens
from tillstream.llm.token_shards import (
    ShardLayout,
    ShardReader,
    read_token_shards,
    write_token_shards,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return queries.load_multilingual_ranks()


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_byte_level_tokenizer()


@pytest.fixture(scope="module")
def by_tiktoken(ranks):
    reference = tiktoken.Encoding(
        "", pat_str=PATTERN, mergeable_ranks=ranks.ranks, special_tokens={}
    )
    return lambda text: tuple(reference.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def by_tokenizers():
    reference = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return lambda text: tuple(
        reference.encode(text or "", add_special_tokens=False).ids
    )


def pretokenize(texts: list[str], special_tokens=()) -> list[list[str]]:
    pretokens, offsets = split_pretokens(pa.array(texts, pa.string()), special_tokens)
    return [
        pretokens[start:stop].cast(pa.string()).to_pylist()
        for start, stop in pairwise(offsets)
    ]


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.text("'  \n\tstmdrvelS1½!é😀　\x1c", max_size=14), max_size=6))
def test_pretokens_match_reference_regex(texts):
    unicode_pattern = PATTERN.replace(r"\s", r"\p{White_Space}").replace(
        r"\S", r"\P{White_Space}"
    )
    assert pretokenize(texts) == [
        regex.findall(unicode_pattern, text) for text in texts
    ]


def test_special_token_is_single_pretoken_and_never_spans_texts():
    actual = pretokenize(["a  <e>'s<e><e>>", "<", "e>"], [b"<e>", b"<e>>"])
    assert actual == [["a", "  ", "<e>", "'s", "<e>", "<e>>"], ["<"], ["e", ">"]]


def test_encoding_matches_reference_tokenizers_across_unicode_planes(
    ranks, tokenizer, by_tiktoken, by_tokenizers
):
    code_points = [
        code for code in range(0, 0x32400, 11) if not 0xD800 <= code < 0xE000
    ]
    text = "".join(f"a{chr(code)}'s {chr(code)}1" for code in code_points)
    for vocabulary, reference_encode in (
        (ranks, by_tiktoken),
        (tokenizer, by_tokenizers),
    ):
        ids, _ = Encoder(vocabulary, capacity=50).encode(pa.array([text]))
        assert tuple(ids) == reference_encode(text)


def test_edge_case_rows_round_trip_with_byte_offsets(spark, ranks, by_tiktoken):
    encoded_df = encode_documents(create_df(spark, EDGE_CASE_ROWS), ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.ranks.items()}
    expected_ids = [(doc_id, by_tiktoken(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(encoded_df) == Counter(
        (doc_id, ids, tuple(accumulate(map(token_lengths.get, ids), initial=0))[:-1])
        for doc_id, ids in expected_ids
    )
    expected_decoded = Counter(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_multiset(decode_documents(encoded_df, ranks)) == expected_decoded


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = list(
        enumerate([None, [None], [-1], [64, 10**6], [], [ranks.ranks[b"\xc3"]]])
    )
    ids_df = create_df(
        spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32())
    ).coalesce(1)
    expected = [None, None, None, None, b"", b"\xc3"]
    assert to_multiset(decode_documents(ids_df, ranks)) == Counter(enumerate(expected))


def test_malformed_utf8_is_read_as_replacement_character(spark, ranks):
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        encode_documents(malformed_df, ranks, decoded=True).first().decoded
        == "a�b".encode()
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.mark.parametrize("sent", [0, 500, 1 << 19])
def test_token_counts_are_independent_of_broadcast_size(
    spark, tokenizer, by_tokenizers, sent
):
    counts_df = count_tokens(
        create_df(spark, EDGE_CASE_ROWS), tokenizer, broadcast_pretokens=sent
    )
    assert to_multiset(counts_df) == Counter(
        (doc_id, len((text or "").encode()), len(by_tokenizers(text)))
        for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    "layout", [ShardLayout(), ShardLayout(1001, 2, "bit"), ShardLayout(777, 4, "byte")]
)
def test_shards_round_trip_token_ids_in_order(
    spark, as_if_large, tmp_path, tokenizer, by_tokenizers, layout
):
    rows = EDGE_CASE_ROWS + [(100 - i, generate_text(i, 9 * i)) for i in range(60)]
    output_dir = str(tmp_path / "with space é")
    write_token_shards(create_df(spark, rows), output_dir, tokenizer, 50256, layout)

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    ids = [(*by_tokenizers(text), 50256) for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip((doc_id for doc_id, _ in rows), offsets, map(len, ids), ids)
    assert to_multiset(read_token_shards(spark, output_dir)) == Counter(expected)
    assert len(list(Path(output_dir, "shards").iterdir())) > 4


def test_range_read_skips_unrelated_chunks_and_detects_corruption(
    spark, tmp_path, tokenizer, by_tokenizers
):
    documents_df = create_df(spark, [(1, generate_text(1, 20_000))])
    write_token_shards(documents_df, str(tmp_path), tokenizer, 0, ShardLayout(4096))
    ids = by_tokenizers(generate_text(1, 20_000))
    content = bytearray(next(tmp_path.glob("shards/*.tokens")).read_bytes())
    assert len(content) < 2 * len(ids)

    content[300] ^= 0xFF
    reader = ShardReader(pa.BufferReader(content))
    assert tuple(reader.ids(5000, 13_000)) == ids[5000:13_000]
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(content[:-1]))
    with pytest.raises(FileExistsError):
        write_token_shards(documents_df, str(tmp_path), tokenizer, 0)


def test_rejects_token_id_exceeding_layout_width():
    with pytest.raises(ValueError, match="does not fit"):
        ShardLayout().split(np.array([65_536]))


def test_empty_input_returns_empty_results(spark, tmp_path, ranks, tokenizer):
    empty_df = create_df(spark, [])
    write_token_shards(empty_df, str(tmp_path), tokenizer, 0)
    assert read_token_shards(spark, str(tmp_path)).count() == 0
    assert (
        encode_documents(empty_df, ranks).count()
        == count_tokens(empty_df, ranks).count()
        == 0
    )


def test_queries_match_reference_tokenizers(spark, sample, by_tiktoken, by_tokenizers):
    table = pq.read_table(sample / "documents.parquet").sort_by("doc_id")
    expected_round_trips = Counter()
    expected_counts = Counter()
    expected_stored = Counter()
    offset = 0
    for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist()):
        tiktoken_ids, hf_ids, text_bytes = (
            by_tiktoken(text),
            by_tokenizers(text),
            text.encode(),
        )
        serialized_ids = ",".join(map(str, tiktoken_ids)).encode()
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (serialized_ids, text_bytes)
        )
        expected_round_trips[doc_id, len(tiktoken_ids), *digests] += 1
        expected_counts[doc_id, len(text_bytes), len(hf_ids), len(hf_ids) > 1024] += 1
        expected_stored[
            doc_id, offset, len(hf_ids) + 1, zlib.crc32(np.array([*hf_ids, 0], "<u4"))
        ] += 1
        offset += len(hf_ids) + 1
    assert (
        to_multiset(queries.bpe_round_trip(spark, str(sample))) == expected_round_trips
    )
    assert (
        to_multiset(queries.document_token_counts(spark, str(sample)))
        == expected_counts
    )
    assert to_multiset(queries.stored_token_ids(spark, str(sample))) == expected_stored
