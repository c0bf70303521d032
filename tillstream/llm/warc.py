"""Write pages to WARC files with revisit records and segmentation, and read back full captures."""

import base64
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, starmap
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.evaluation import with_columns_no_pushdown
from tillstream.llm import arrays, files
from tillstream.llm.warc_records import (
    format_record,
    encode_chunked,
    extract_http_payload,
    parse_records,
)
from tillstream.primitives.keyed import earliest_per_key, join_lookup
from tillstream.session import materialize_as_table

# Maps record columns to their WARC header fields. Page-ID is an extension field.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
    "origin_id": "warc-segment-origin-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_COLUMN_TYPES = {
    "captured_at": "timestamp",
    "page_id": "long",
    "segment_number": "int",
    "total_length": "long",
}
_TEXT_COLUMNS = ["archive", *_HEADER_FIELDS, "problem"]
_SEGMENT_COLUMNS = ["origin_id", "segment_number", "total_length"]

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
# Alphabets used by Spark's conv() and by base32 (RFC 4648).
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BYTES_PER_BATCH = 1 << 22
_RECORDS_PER_BATCH = 4096


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _build_page_records(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield a response and any continuation records, or a revisit if the page has no payload."""
    record_id = page["record_id"]
    url = page["url"] and re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["payload"] is None:
        fields["WARC-Type"], fields["WARC-Profile"] = "revisit", _REVISIT_PROFILE
        fields["WARC-Refers-To"] = page["original_id"]
        yield format_record(fields, _HTTP_HEAD)
        return

    block = _HTTP_HEAD + encode_chunked(page["payload"], chunk_bytes)
    offsets = range(0, len(block), segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(record_id, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield format_record(fields, block[offset : offset + segment_bytes])


def _write_files(
    records: Iterator[bytes], output_dir: str, date: str, file_bytes: int
) -> Iterator[str]:
    """Write one gzip member per record, rolling files over at ``file_bytes``, and yield the filenames."""
    for file_index, first_record in enumerate(records):
        filename = (
            f"part-{TaskContext.get().partitionId():06d}-{file_index:05d}.warc.gz"
        )
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(output_dir, filename),
            "WARC-Date": date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = format_record(
            fields, b"software: tillstream\r\nformat: WARC File Format 1.1\r\n"
        )
        with files.create_file(f"{output_dir}/{filename}") as out:
            bytes_written = out.write(gzip.compress(warcinfo, mtime=0))
            for record in chain([first_record], records):
                bytes_written += out.write(
                    gzip.compress(record, compresslevel=3, mtime=0)
                )
                if bytes_written >= file_bytes:
                    break
        yield filename


def _deduplicate_by_payload(captures: DataFrame) -> DataFrame:
    flagged_df = captures.withColumn("has_no_id", F.isnull("page_id"))
    deduplicated_df = earliest_per_key(
        flagged_df, ["sha1"], ["has_no_id", "page_id", "url"]
    )
    return deduplicated_df.select(*captures.columns)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``sha1``, ``is_original`` flag and ``payload`` (NULL for revisits).

    Payloads are deduplicated map-side before the shuffle, and revisits are identified from
    digests alone, so a payload shared by most pages does not become a hot key.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    captures = captures.withColumn("sha1", F.sha1("payload"))
    is_small = (
        F.length("payload") < min_revisit_bytes if min_revisit_bytes else F.lit(False)
    )

    originals = _deduplicate_by_payload(captures.filter(~is_small))
    digests = materialize_as_table(captures.filter(~is_small).drop("payload"))
    revisits = digests.exceptAll(_deduplicate_by_payload(digests))
    non_originals = captures.filter(is_small).unionByName(
        revisits, allowMissingColumns=True
    )
    return originals.withColumn("is_original", F.lit(True)).unionByName(
        non_originals.withColumn("is_original", F.lit(False))
    )


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 1 << 14,
    chunk_bytes: int = 1 << 12,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> int:
    """Archive ``page_id``, ``url`` and ``html`` in the new directory ``path``; return the file count.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the lowest id is
    written as a response and the rest as revisits. A response is an HTTP message in chunks of
    ``chunk_bytes``. It is split into segments of ``segment_bytes``, which may continue in the next
    file once the current one reaches ``file_bytes``.

    Every row gets its own record. Ties on id and payload are broken by the lowest url, and NULL
    ids sort last. NULL html is written as an empty payload, and the header field for a NULL id or
    url is omitted. Spaces and control characters in a url are percent-encoded. Empty input
    produces no files. Extra columns are ignored.
    """
    output_dir = files.create_output_dir(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_page(row_index: int, page: dict) -> Iterator[bytes]:
        # Derive an original's id from its payload digest so revisits in any task can reference it.
        original_id = _record_id(output_dir, date, page["sha1"])
        row_key = (output_dir, date, TaskContext.get().partitionId(), row_index)
        record_id = original_id if page["is_original"] else _record_id(*row_key)
        page_with_ids = page | {"record_id": record_id, "original_id": original_id}
        return _build_page_records(page_with_ids, date, segment_bytes, chunk_bytes)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = chain.from_iterable(starmap(serialize_page, enumerate(rows)))
        for filename in _write_files(records, output_dir, date, file_bytes):
            yield pa.record_batch({"name": [filename]})

    # Sort deterministically so a retried task writes identical bytes.
    planned_df = _plan_records(pages, min_revisit_bytes)
    sorted_df = planned_df.sortWithinPartitions("page_id", "sha1", "url", "is_original")
    return sorted_df.mapInArrow(write_partition, "name string").count()


def _read_file_records(uri: str) -> Iterator[dict]:
    with files.open_file(uri) as file:
        stream = io.BufferedReader(file, 1 << 20)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            for fields, block in parse_records(stream):
                row = {
                    column: fields.get(field)
                    for column, field in _HEADER_FIELDS.items()
                }
                yield row | {"archive": uri, "block": block}
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
            yield {"archive": uri, "problem": "damaged_archive", "block": b""}


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [*((name, pa.string()) for name in _TEXT_COLUMNS), ("block", pa.binary())]
    )
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["block"])
        if buffered_bytes >= _BYTES_PER_BATCH or len(buffer) >= _RECORDS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all raw records from the ``.warc`` and ``.warc.gz`` files under ``path``.

    Files are streamed, so they can be any size. A corrupt file yields its records up to the point
    of corruption, followed by one row whose ``problem`` is ``damaged_archive``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = chain.from_iterable(batch["file_path"].to_pylist() for batch in batches)
        return _to_record_batches(chain.from_iterable(map(_read_file_records, uris)))

    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = "".join(f"{name} string, " for name in _TEXT_COLUMNS) + "block binary"
    records = files_df.select("_metadata.file_path").mapInArrow(read_partition, schema)
    return records.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in _COLUMN_TYPES.items()}
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Return one row per logical record, with its ``block`` segments concatenated in order.

    Segments may come from any file in any order, and are deduplicated. Only segments are shuffled,
    and each group holds one record's content. ``problem`` is set to ``broken_segments`` if segments
    are missing or conflict, and to ``wrong_length`` if they do not add up to the declared total
    length. In both cases ``block`` is NULL. The input is scanned twice.
    """
    segment_number = F.col("segment_number")
    unsegmented = records.filter(segment_number.isNull()).drop(*_SEGMENT_COLUMNS)
    metadata_columns = [
        name
        for name in unsegmented.columns
        if name not in ("record_id", "problem", "block")
    ]
    sorted_segments = F.sort_array(F.collect_list(F.struct(segment_number, "block")))
    grouped = (
        records.filter(segment_number.isNotNull())
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(
            *(
                F.min(F.when(segment_number == 1, F.col(name))).alias(name)
                for name in metadata_columns
            ),
            F.max("total_length").alias("total_length"),
            F.array_distinct(sorted_segments).alias("parts"),
        )
    )
    # Casting to string and back preserves the bytes and concatenates them with a single copy.
    full_block = F.array_join(F.col("parts.block").cast("array<string>"), "").cast(
        "binary"
    )
    in_sequence = F.col("parts.segment_number") == F.sequence(F.lit(1), F.size("parts"))
    problem = F.when(~in_sequence | F.isnull("total_length"), "broken_segments").when(
        F.length("block") != F.col("total_length"), "wrong_length"
    )
    reassembled = grouped.withColumn("block", full_block).withColumn("problem", problem)
    combined = unsegmented.unionByName(reassembled.select(unsegmented.columns))
    return combined.withColumn("block", F.when(F.isnull("problem"), F.col("block")))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to base32, mapping every ten hex digits to eight base32 digits."""
    groups = [
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read the responses, resources and revisits under ``path``, plus any record with a ``problem``.

    Segments are reassembled and HTTP framing is removed to produce ``payload``, ``payload_bytes``
    and the base32 SHA-1 ``payload_digest``. These are NULL for revisits; see
    :func:`resolve_revisits`. ``problem`` may also be ``broken_framing``, or
    ``wrong_digest`` if the declared SHA-1 does not match the payload.
    """

    @F.arrow_udf("binary")
    def extract_payloads(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
        pairs = zip(arrays.as_list(blocks), is_http.to_pylist())
        return pa.array(
            [extract_http_payload(b) if b and http else b for b, http in pairs],
            pa.binary(),
        )

    record_type = F.col("record_type")
    stated_digest = F.upper("stated_digest")
    has_content = record_type.isin("response", "resource")
    is_http = F.lower("content_type").startswith("application/http")
    captures = (
        reassemble_segments(read_records(spark, path))
        .filter(has_content | (record_type == "revisit") | F.isnotnull("problem"))
        .withColumn(
            "payload", extract_payloads(F.when(has_content, F.col("block")), is_http)
        )
    )
    digest_mismatch = stated_digest != F.concat(F.lit("SHA1:"), "payload_digest")
    problem = F.when(has_content & F.isnull("payload"), "broken_framing").when(
        stated_digest.rlike("^SHA1:[A-Z2-7]{32}$") & digest_mismatch, "wrong_digest"
    )
    return (
        with_columns_no_pushdown(captures, sha1=F.sha1("payload"))
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .withColumn("payload_digest", _hex_to_base32(F.col("sha1")))
        .withColumn("problem", F.coalesce("problem", problem))
        .drop("block", "sha1", "stated_digest")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join each revisit to its original response's payload columns and page id (as ``refers_to``).

    Drop ``payload`` first if only its size and digest are needed. A revisit with no matching
    response gets the ``problem`` ``missing_original``. The input is scanned three times, so
    materialize it first.
    """
    is_revisit = F.equal_null("record_type", F.lit("revisit"))
    payload_columns = [name for name in captures.columns if name.startswith("payload")]
    originals = (
        captures.filter(~is_revisit & F.isnull("problem") & F.isnotnull("record_id"))
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min(F.struct(*payload_columns)).alias("original"),
        )
    )
    revisits = (
        join_lookup(
            captures.filter(is_revisit), originals, ["refers_to_record"], "left"
        )
        .withColumns({name: F.col("original")[name] for name in payload_columns})
        .withColumn("problem", F.when(F.isnull("original"), "missing_original"))
        .drop("original")
    )
    return captures.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)
