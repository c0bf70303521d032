"""Count tokens per document without materializing token ids.

Subword counts are computed once per distinct pre-token in the corpus. That table is joined to each
document's pre-token frequencies, and the products are summed. The most frequent pre-tokens would
skew the join and make up most of its rows, so a bounded number of them are broadcast and joined
map-side. Only the remaining pre-tokens are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.bpe import Vocabulary
from tillstream.llm.frames import cache_per_worker, select_clean_text
from tillstream.llm.pretokens import split_pretokens
from tillstream.session import materialize_as_table

_MAX_BUFFERED_ROWS = 1 << 20
_MAX_BROADCAST_PRETOKEN_BYTES = 64


def build_pretoken_table(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``pretoken`` with its corpus ``frequency`` and subword count (``pieces``)."""
    special_tokens = tuple(vocabulary.specials)
    get_merger = cache_per_worker(documents.sparkSession, vocabulary.merger)

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in arrays.slice_batches(batches):
            buffer.append(
                split_pretokens(batch["text"], special_tokens)[0].value_counts()
            )
            if sum(map(len, buffer)) >= _MAX_BUFFERED_ROWS:
                yield _sum_frequencies(buffer)
                buffer = []
        if buffer:
            yield _sum_frequencies(buffer)

    @F.arrow_udf("int")
    def count_pieces(pretokens: pa.Array) -> pa.Array:
        return pa.array(
            map(len, map(get_merger(), arrays.as_list(pretokens))), pa.int32()
        )

    return (
        select_clean_text(documents)
        .mapInArrow(count_pretokens, "pretoken binary, frequency long")
        .groupBy("pretoken")
        .agg(F.sum("frequency").alias("frequency"))
        .withColumn("pieces", count_pieces("pretoken"))
    )


def _sum_frequencies(value_counts: list[pa.StructArray]) -> pa.RecordBatch:
    pretokens, counts = pa.concat_arrays(value_counts).flatten()
    encoded = pretokens.dictionary_encode()
    sums = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(np.int64)
    return pa.record_batch({"pretoken": encoded.dictionary, "frequency": sums})


def _top_pretokens(pretokens_df: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short pre-tokens, using a histogram to avoid a sort."""
    candidates = pretokens_df.filter(
        F.length("pretoken") <= _MAX_BROADCAST_PRETOKEN_BYTES
    )
    frequency_bucket = F.floor(8 * F.log2("frequency"))
    for bucket, count in sorted(
        candidates.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            candidates = candidates.filter(frequency_bucket > bucket)
            break
    return candidates.select("pretoken", "pieces").toArrow()


def _partial_token_counts(
    batch: pa.RecordBatch, special_tokens: tuple, lookup: dict[bytes, int]
) -> pa.RecordBatch:
    """Per document, return a subtotal row for pre-tokens in ``lookup`` and a row per unmatched pre-token."""
    pretokens, bounds = split_pretokens(batch["text"], special_tokens)
    encoded = pretokens.dictionary_encode()
    pairs = arrays.bounds_to_row_indices(bounds) << 32 | encoded.indices.to_numpy()
    pairs, frequencies = np.unique(pairs, return_counts=True)
    row_indices = pairs >> 32
    codes = pairs & 0xFFFFFFFF

    pieces = np.array(
        [lookup.get(pretoken, 0) for pretoken in arrays.as_list(encoded.dictionary)],
        int,
    )[codes]
    subtotals = arrays.row_sums(
        frequencies * pieces, row_indices.searchsorted(np.arange(len(bounds)))
    )
    is_unmatched = pieces == 0
    doc_rows = batch.drop_columns("text").take(
        np.append(np.arange(len(batch)), row_indices[is_unmatched])
    )
    join_keys = [
        pa.nulls(len(batch), pa.binary()),
        encoded.dictionary.take(codes[is_unmatched]),
    ]
    keyed_rows = doc_rows.append_column("pretoken", pa.concat_arrays(join_keys))
    return keyed_rows.append_column(
        "times", pa.array(np.append(subtotals, frequencies[is_unmatched]))
    )


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, *, broadcast_pretokens: int = 1 << 19
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full ``text``.

    At most ``broadcast_pretokens`` pre-tokens of up to 64 bytes are broadcast; this limit does not
    affect the result. NULL or empty text has a count of 0. Rows with a NULL or duplicate id are
    counted separately, and extra columns are ignored.
    """
    pretokens_df = materialize_as_table(build_pretoken_table(documents, vocabulary))
    frequent = _top_pretokens(pretokens_df, broadcast_pretokens)
    special_tokens = tuple(vocabulary.specials)
    get_lookup = cache_per_worker(
        documents.sparkSession,
        lambda: dict(zip(*map(arrays.as_list, frequent.columns))),
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            yield _partial_token_counts(batch, special_tokens, get_lookup())

    text_metadata = {
        "n_bytes": F.octet_length("text").cast("long"),
        "digest": F.xxhash64("text"),
    }
    schema = "doc_id long, n_bytes long, digest long, pretoken binary, times long"
    partials = (
        select_clean_text(documents)
        .withColumns(text_metadata)
        .mapInArrow(compute_partial_counts, schema)
    )

    # Salt the join key of subtotal rows to avoid skew. It is invalid UTF-8, so it matches no pre-token.
    salted_key = F.concat(
        F.lit(b"\xff"), F.unhex(F.hex(F.xxhash64("doc_id", "digest")))
    )
    return (
        partials.withColumn("pretoken", F.coalesce("pretoken", salted_key))
        .join(pretokens_df, "pretoken", "left")
        .groupBy("doc_id", "n_bytes", "digest")
        .agg(
            F.sum(F.col("times") * F.coalesce("pieces", F.lit(1))).alias("total"),
            F.count_if(F.isnull("pieces")).cast("int").alias("copies"),
        )
        .withColumn(
            "n_tokens", F.explode(F.array_repeat(F.expr("total div copies"), "copies"))
        )
        .select("doc_id", "n_bytes", "n_tokens")
    )
