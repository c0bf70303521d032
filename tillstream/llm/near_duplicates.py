"""Cluster near-duplicate documents, using Order MinHash for candidates and alignment to verify.

1. Texts with identical word sequences are deduplicated, keeping the smallest id.
2. Texts that share a sketch form a bucket, and buckets with the same minimum id form a candidate
   group (the ``crowd`` column).
3. Each group is partitioned into tiles of bounded size. A task returns only spanning edges for its
   tile, never all pairs. Nearly every group fits in one tile and is fully resolved at this point.
4. In larger groups each text is assigned to two random tiles, which connects most of the group in
   linear time. Texts that may still have undiscovered edges are then compared block by block, so
   no candidate is dropped.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.graph.components import find_connected_components
from tillstream.llm import arrays
from tillstream.llm.characters import ngrams, word_hashes
from tillstream.llm.frames import broadcast_if_small, select_clean_text
from tillstream.llm.order_minhash import OrderMinHash, label_occurrences
from tillstream.primitives.keyed import join_lookup
from tillstream.session import materialize_as_table

# Fixed weight added to each text's word count, which bounds the number of texts per block.
_TEXT_OVERHEAD = 32


def _compute_sketches(documents: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            words, bounds = word_hashes(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "wording": [
                    xxhash.xxh3_128_digest(words[a:b]) for a, b in pairwise(bounds)
                ],
                "weight": np.diff(bounds) + _TEXT_OVERHEAD,
                "sketches": arrays.list_array(*minhash.sketches(words, bounds)),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, wording binary, weight long, sketches array<long>"
    return select_clean_text(documents).mapInArrow(sketch_batches, schema)


def _build_candidate_groups(unique_docs: DataFrame, block_words: int) -> DataFrame:
    """Return each member's ``doc_id``, ``weight``, group (``crowd``) and group size in blocks."""
    exploded = unique_docs.select(
        "doc_id", "weight", F.explode("sketches").alias("sketch")
    )
    buckets = (
        exploded.groupBy("sketch")
        .agg(F.min("doc_id").alias("crowd"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    joined = join_lookup(exploded, buckets, ["sketch"])
    members = materialize_as_table(
        joined.select("crowd", "doc_id", "weight").distinct()
    )
    sizes = members.groupBy("crowd").agg(
        F.ceil(F.sum("weight") / block_words).alias("blocks")
    )
    return join_lookup(members, sizes, ["crowd"])


def _pack_word_hashes(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``words`` of each candidate document as packed 32-bit hashes."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            words, bounds = word_hashes(batch["text"])
            packed = arrays.binary_array(words.astype("<u4"), bounds)
            yield pa.record_batch({"doc_id": batch["doc_id"], "words": packed})

    ids = broadcast_if_small(candidates.select("doc_id").distinct())
    candidate_docs = select_clean_text(documents).join(ids, "doc_id", "left_semi")
    return candidate_docs.mapInArrow(
        pack_batches, "doc_id long, words binary"
    ).distinct()


def _unpack_word_hashes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = arrays.flatten_bytes(packed)
    return data.view("<u4"), bounds // 4


def _block(num_blocks: Column | str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", "crowd", F.lit(salt)), num_blocks)


def _merge_clusters(
    clusters: DataFrame, tiles: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Update ``class_id`` using the edges found within each ``crowd`` and ``tile``."""

    def find_edges(tile: pa.Table) -> pa.Table:
        words, bounds = _unpack_word_hashes(tile["words"].combine_chunks())
        edges = list(minhash.spanning_links(words, bounds, tile["class_id"].to_numpy()))
        return pa.table([*np.array(edges, np.int64).reshape(-1, 2).T], ["src", "dst"])

    grouped = tiles.select("crowd", "tile", "class_id", "words").groupBy(
        "crowd", "tile"
    )
    edges = materialize_as_table(grouped.applyInArrow(find_edges, "src long, dst long"))
    if edges.isEmpty():
        return clusters
    roots = find_connected_components(edges)
    min_ids = roots.groupBy("root").agg(F.min("node").alias("least"))
    id_map = join_lookup(roots, min_ids, ["root"]).select(
        F.col("node").alias("class_id"), "least"
    )
    remapped = clusters.join(id_map, "class_id", "left")
    return materialize_as_table(
        remapped.select("doc_id", F.coalesce("least", "class_id").alias("class_id"))
    )


def _flag_minority_members(members: DataFrame) -> DataFrame:
    """Return the members of candidate groups that contain multiple clusters.

    ``is_stray`` flags minority members: those outside the group's largest cluster by weight.
    """
    weights = members.groupBy("crowd", "class_id").agg(F.sum("weight").alias("weight"))
    largest_cluster = F.max_by("class_id", F.struct("weight", "class_id")).alias(
        "heaviest"
    )
    group_stats = weights.groupBy("crowd").agg(
        largest_cluster, F.count("*").alias("classes")
    )
    joined = join_lookup(members, group_stats.filter("classes > 1"), ["crowd"])
    return joined.select(
        *members.columns, F.expr("class_id != heaviest").alias("is_stray")
    )


def _filter_linkable_members(
    members: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return minority members that share enough k-mers with other clusters for a possible match.

    Runs in linear time and prunes groups whose members only have a passage in common.
    """

    def explode_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, column="words"):
            kmers, bounds = ngrams(
                *_unpack_word_hashes(batch["words"]), minhash.shingle_words
            )
            sizes = np.diff(bounds)
            min_shared = pa.array(sizes - minhash.allowed_edits(sizes))
            docs = batch.select(["doc_id", "class_id"]).append_column(
                "needed", min_shared
            )
            labelled = pa.array(label_occurrences(kmers, bounds).view(np.int64))
            yield docs.take(arrays.bounds_to_row_indices(bounds)).append_column(
                "kmer", labelled
            )

    def extract_kmers(df: DataFrame) -> DataFrame:
        doc_words = df.select("doc_id", "class_id").distinct().join(words, "doc_id")
        return doc_words.mapInArrow(
            explode_kmers, "doc_id long, class_id long, needed long, kmer long"
        )

    is_shared = (F.min("class_id") < F.max("class_id")).alias("is_shared")
    shared_kmers = (
        extract_kmers(members).groupBy("kmer").agg(is_shared).filter("is_shared")
    )
    minority = members.filter("is_stray")
    matched_kmers = join_lookup(
        extract_kmers(minority), shared_kmers, ["kmer"], "left_semi"
    )
    eligible_docs = (
        matched_kmers.groupBy("doc_id", "needed").count().filter("count >= needed")
    )
    return minority.join(eligible_docs, "doc_id", "left_semi")


def _remaining_tiles(members: DataFrame, block_words: int) -> DataFrame:
    """Assign tiles so that each minority member shares one with every other member of its group."""
    is_minority, minority_blocks, majority_blocks = map(
        F.col, ("is_stray", "stray_blocks", "settled_blocks")
    )
    block_counts = members.groupBy("crowd").agg(
        F.ceil(F.sum(F.when(is_minority, F.col("weight"))) / block_words).alias(
            "stray_blocks"
        ),
        F.ceil(F.sum(F.when(~is_minority, F.col("weight"))) / block_words).alias(
            "settled_blocks"
        ),
    )
    block = F.when(is_minority, _block(minority_blocks)).otherwise(
        minority_blocks + _block(majority_blocks)
    )
    partners = F.sequence(
        F.lit(0),
        F.when(is_minority, minority_blocks + majority_blocks).otherwise(
            minority_blocks
        )
        - 1,
    )
    return (
        join_lookup(members, block_counts.filter(minority_blocks > 0), ["crowd"])
        .withColumn("partner", F.explode(partners))
        .withColumn(
            "tile",
            F.greatest(block, "partner") * minority_blocks + F.least(block, "partner"),
        )
    )


def cluster_near_duplicates(
    documents: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    *,
    block_words: int = 1 << 17
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate cluster.

    Full texts are compared as case-insensitive, whitespace-delimited words. Each task holds two
    blocks of about ``block_words`` words; this does not limit the cluster size.

    Texts shorter than a shingle match only identical word sequences, so NULL, empty and blank texts
    form one cluster. Duplicate rows are all returned. Different texts that share an id may merge
    their clusters. Rows with a NULL id create no edges and get a NULL ``class_id``. Other columns
    are ignored.
    """
    sketches = materialize_as_table(_compute_sketches(documents, minhash))
    unique_docs = materialize_as_table(
        sketches.filter(F.isnotnull("doc_id"))
        .groupBy("wording")
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "weight", "sketches")))
    )
    candidate_groups = _build_candidate_groups(unique_docs, block_words)
    words = materialize_as_table(_pack_word_hashes(documents, candidate_groups))
    clusters = words.select("doc_id", F.col("doc_id").alias("class_id")).distinct()

    random_tiles = F.explode(
        F.array_distinct(F.array(_block("blocks", 1), _block("blocks", 2)))
    )
    members = candidate_groups.join(words, "doc_id").withColumn(
        "class_id", F.col("doc_id")
    )
    clusters = _merge_clusters(
        clusters, members.withColumn("tile", random_tiles), minhash
    )

    large_groups = candidate_groups.filter("blocks > 1").join(clusters, "doc_id")
    unresolved = materialize_as_table(_flag_minority_members(large_groups))
    if not unresolved.isEmpty():
        linkable = unresolved.filter("NOT is_stray").unionByName(
            _filter_linkable_members(unresolved, words, minhash)
        )
        tiles = _remaining_tiles(materialize_as_table(linkable), block_words)
        clusters = _merge_clusters(clusters, tiles.join(words, "doc_id"), minhash)

    cluster_lookup = unique_docs.join(clusters, "doc_id", "left").select(
        "wording", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    class_id = F.when(F.isnotnull("doc_id"), F.col("class_id")).alias("class_id")
    return sketches.join(cluster_lookup, "wording", "left").select("doc_id", class_id)


def drop_near_duplicates(
    documents: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, breaking ties by the smallest text.

    All columns are preserved. Rows with a NULL id belong to no cluster and are always kept.
    See :func:`cluster_near_duplicates`.
    """
    clusters = cluster_near_duplicates(documents, minhash).filter(F.isnotnull("doc_id"))
    is_canonical = F.bool_or(F.col("doc_id") == F.col("class_id")).alias("stays")
    id_stats = clusters.groupBy("doc_id").agg(is_canonical, F.count("*").alias("rows"))
    affected = materialize_as_table(id_stats.filter("NOT stays OR rows > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return documents.join(ids, documents["doc_id"] == ids["doc_id"], how)

    unaffected = filter_by_ids(affected, "left_anti")
    duplicate_ids = affected.filter("stays")
    if duplicate_ids.isEmpty():
        return unaffected
    first_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    deduplicated = (
        filter_by_ids(duplicate_ids, "left_semi").groupBy("doc_id").agg(first_row)
    )
    return unaffected.union(deduplicated.select("row.*"))
