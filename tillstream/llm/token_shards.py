"""Store token ids on disk in compressed, byte- or bit-shuffled blocks.

The high bits of token ids have much lower entropy than the low bits, so each plane is compressed
separately. A shard file holds the concatenated token ids of a range of documents:

    chunks   one per block of ids, with one zstandard frame per byte plane or bit plane
    footer   an Arrow stream of (doc_id, n_tokens); its metadata holds the layout and the chunk
             index, which lists every frame's start offset and the last frame's end offset
    trailer  the footer offset as 8 little-endian bytes, followed by the magic bytes

An output directory stores the files under ``shards`` and lists them in the Parquet table
``manifest``, which is committed only after all shards are complete.
"""

import json
import struct
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm import arrays, files
from tillstream.llm.bpe import Encoder, Vocabulary
from tillstream.llm.frames import cache_per_worker, select_clean_text
from tillstream.session import shuffle_partitions
from tillstream.sources import storage

_MAGIC = b"TKPLANE1"
_TRAILER, _TRAILER_BYTES = "<Q8s", 16
_MANIFEST_SCHEMA = "shard string, n_documents long, n_tokens long"
_IDS_PER_BATCH = 1 << 20
# Token ids are not returned to the executor, which leaves memory for a larger cache than usual.
_PRETOKEN_CACHE_SIZE = 1 << 19


@dataclass(frozen=True)
class ShardLayout:
    """Storage layout of a shard: ids per block, bytes per id, and plane type."""

    block_ids: int = 1 << 16
    id_bytes: Literal[2, 4] = 2
    planes: Literal["byte", "bit"] = "byte"

    def __post_init__(self):
        if (
            self.block_ids < 1
            or self.id_bytes not in (2, 4)
            or self.planes not in ("byte", "bit")
        ):
            raise ValueError(f"No such layout: {self}")

    @property
    def planes_per_block(self) -> int:
        """The number of frames in a chunk."""
        return self.id_bytes * (8 if self.planes == "bit" else 1)

    def split(self, ids: np.ndarray) -> np.ndarray:
        """Split a block of ids into planes, one per row, least significant first."""
        if int(ids.max()) >> 8 * self.id_bytes:
            raise ValueError(
                f"Token id {ids.max()} does not fit into {self.id_bytes} bytes."
            )
        byte_matrix = (
            ids.astype(f"<u{self.id_bytes}").view(np.uint8).reshape(len(ids), -1)
        )
        if self.planes == "bit":
            return np.packbits(
                np.unpackbits(byte_matrix, axis=1, bitorder="little").T, axis=1
            )
        return byte_matrix.T

    def join(self, planes: np.ndarray) -> np.ndarray:
        """Reassemble a block of ids from its planes. With bit planes, a partial block is zero-padded."""
        byte_matrix = planes.T
        if self.planes == "bit":
            byte_matrix = np.packbits(
                np.unpackbits(planes, axis=1).T, axis=1, bitorder="little"
            )
        return (
            np.ascontiguousarray(byte_matrix)
            .view(f"<u{self.id_bytes}")
            .ravel()[: self.block_ids]
        )


def _write_shard(
    out: pa.NativeFile,
    batches: Iterable[tuple[pa.RecordBatch, np.ndarray]],
    layout: ShardLayout,
) -> pa.Table:
    """Write (document metadata, token ids) batches to a shard and return its footer table."""
    compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
    frame_offsets = [0]
    doc_batches = []
    pending_ids = np.empty(0, np.int32)

    def write_chunk(block: np.ndarray) -> None:
        for plane in layout.split(block):
            frame_offsets.append(
                frame_offsets[-1] + out.write(compressor.compress(plane.tobytes()))
            )

    for doc_batch, ids in batches:
        doc_batches.append(doc_batch)
        pending_ids = np.concatenate([pending_ids, ids])
        while len(pending_ids) >= layout.block_ids:
            write_chunk(pending_ids[: layout.block_ids])
            pending_ids = pending_ids[layout.block_ids :]
    if len(pending_ids):
        write_chunk(pending_ids)

    metadata = {
        "layout": json.dumps(asdict(layout)),
        "index": json.dumps(frame_offsets),
    }
    footer = (
        pa.Table.from_batches(doc_batches)
        .combine_chunks()
        .replace_schema_metadata(metadata)
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, footer.schema, options=options) as stream:
        stream.write_table(footer)
    out.write(sink.getvalue())
    out.write(struct.pack(_TRAILER, frame_offsets[-1], _MAGIC))
    return footer


class ShardReader:
    """Random-access reader for ranges of token ids in an open shard file."""

    def __init__(self, file: pa.NativeFile):
        footer_end = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, footer_end) if footer_end > 0 else b""
        if not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token shard.")
        footer_start, _ = struct.unpack(_TRAILER, trailer)
        footer = pa.ipc.open_stream(
            file.read_at(footer_end - footer_start, footer_start)
        ).read_all()
        self.doc_ids = footer["doc_id"].combine_chunks()
        self.bounds = arrays.sizes_to_bounds(footer["n_tokens"].to_numpy())
        self.layout = ShardLayout(**json.loads(footer.schema.metadata[b"layout"]))
        self._file = file
        self._index = json.loads(footer.schema.metadata[b"index"])
        self._decompressor = zstandard.ZstdDecompressor()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, stop)``, relative to this shard."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"The shard has {self.bounds[-1]} ids, not {start} to {stop}."
            )
        block_size = self.layout.block_ids
        blocks = [
            self._block(block_index)
            for block_index in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[start % block_size :][
            : stop - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        num_planes = self.layout.planes_per_block
        offsets = self._index[
            block_index * num_planes : (block_index + 1) * num_planes + 1
        ]
        chunk = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            chunk[start - offsets[0] : end - offsets[0]]
            for start, end in pairwise(offsets)
        )
        planes = b"".join(map(self._decompressor.decompress, frames))
        return self.layout.join(np.frombuffer(planes, np.uint8).reshape(num_planes, -1))


def write_token_shards(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``path`` must not already contain shards. NULL or empty text is stored as just ``end_id``. Rows
    with a NULL id sort first, and rows with duplicate ids are all kept, ordered by text. Empty
    input produces no shards. Extra columns are ignored.
    """
    spark = documents.sparkSession
    shard_dir = files.create_output_dir(spark, f"{path}/shards")
    get_encoder = cache_per_worker(
        spark, lambda: Encoder(vocabulary, _PRETOKEN_CACHE_SIZE)
    )

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        ids, bounds = get_encoder().encode(batch["text"])
        doc_batch = pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": np.diff(bounds) + 1}
        )
        return doc_batch, np.insert(ids, bounds[1:], end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = map(encode_batch, arrays.slice_batches(batches))
        if (first_batch := next(encoded, None)) is not None:
            filename = f"{TaskContext.get().partitionId():08d}.tokens"
            with files.create_file(f"{shard_dir}/{filename}") as out:
                token_counts = _write_shard(out, chain([first_batch], encoded), layout)[
                    "n_tokens"
                ].to_numpy()
            entry = {
                "shard": [filename],
                "n_documents": [len(token_counts)],
                "n_tokens": [token_counts.sum()],
            }
            yield pa.record_batch(entry)

    # Sort before tokenizing, because the text is smaller than its token ids.
    sorted_df = (
        select_clean_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_token_shards(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    shard_dir = storage.to_uri(spark, f"{path}/shards")
    build_ids_array = arrays.binary_array if packed else arrays.list_array

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with files.open_file(f"{shard_dir}/{entry['shard']}") as file:
                shard = ShardReader(file)
                for doc_start, doc_stop in arrays.iter_chunk_ranges(
                    shard.bounds, _IDS_PER_BATCH
                ):
                    bounds = shard.bounds[doc_start : doc_stop + 1]
                    ids = shard.ids(bounds[0], bounds[-1]).view("<i4")
                    columns = {
                        "doc_id": shard.doc_ids[doc_start:doc_stop],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": build_ids_array(ids, bounds - bounds[0]),
                    }
                    yield pa.record_batch(columns)

    # The manifest has only one row per write task, so an unpartitioned window is safe.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{path}/manifest")
        .withColumn("start", start_offset)
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )
