"""Test near-duplicate clustering against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    edit_distances,
    apply_random_edits,
    create_df,
    generate_text,
)
from tillstream.llm import near_duplicates, queries
from tillstream.llm.alignment import banded_distance, find_best_infix, within_distance
from tillstream.llm.characters import word_hashes
from tillstream.llm.frames import BROADCAST_KEYS_SETTING
from tillstream.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tillstream.llm.order_minhash import OrderMinHash


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    words = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: [*zip(*(doc_words[offset:] for offset in range(5)))]
        for doc_id, doc_words in words.items()
    }
    shingle_sets = {
        doc_id: set(doc_shingles) for doc_id, doc_shingles in shingles.items()
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        shorter, longer = sorted((shingles[left], shingles[right]), key=len)
        is_candidate = 5 * len(shorter) >= 4 * len(longer) and not shingle_sets[
            left
        ].isdisjoint(shingle_sets[right])
        if clusters[left] != clusters[right] and (
            words[left] == words[right]
            or (is_candidate and 5 * edit_distances(shorter, longer)[-1] <= len(longer))
        ):
            new_id, old_id = sorted((clusters[left], clusters[right]))
            clusters = {
                doc_id: new_id if cluster_id == old_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


@pytest.mark.parametrize("seed", range(30))
def test_bit_parallel_distances_match_reference(seed):
    rng = random.Random(seed)
    source = rng.choices("abcdefgh"[: 2 + seed % 7], k=rng.choice([0, 1, 40, 700]))
    target = apply_random_edits(
        " ".join(source), rng.randint(0, len(source) // 3), seed
    ).split()
    target = target[rng.randint(0, 9) :] + ["a"] * rng.choice([0, 0, 300])
    distance = edit_distances(source, target)[-1]
    for left, right in ((source, target), (target, source)):
        assert banded_distance(left, right, int(distance)) == distance
        assert banded_distance(left, right, int(distance) // 9) >= distance
    assert within_distance(source, target, int(distance))
    assert not distance or not within_distance(source, target, int(distance) - 1)
    infix_distances = edit_distances(source[5:90], target, anywhere=True)
    assert find_best_infix(source[5:90], target) == (
        infix_distances.min(),
        infix_distances.argmin(),
    )


def test_sketches_depend_on_order_and_repetition():
    passages = [generate_text(seed, 300) for seed in range(8)]
    texts = [passages, passages, passages[::-1], passages[:1] * 2, passages[:1] * 8]
    minhash = OrderMinHash(miss_chance=1e-30)
    sketches, _ = minhash.sketches(*word_hashes(pa.array(map(" ".join, texts))))
    original, duplicate, reordered, repeated_2x, repeated_8x = sketches.reshape(5, -1)
    assert (original == duplicate).all() and np.mean(
        original == reordered
    ) < 0.15 > np.mean(repeated_2x == repeated_8x)


@pytest.mark.parametrize("block_words", [1 << 17, 400])
def test_clusters_match_brute_force_for_any_block_size(spark, as_if_large, block_words):
    texts = [apply_random_edits(generate_text(1, 150), i % 9, i) for i in range(90)]
    texts += [
        f"{generate_text(2, 70)} {generate_text(100 + i // 2, 30)} {i}"
        for i in range(40)
    ]
    texts += [
        generate_text(3, 100),
        generate_text(3, 100).upper(),
        generate_text(3, 81),
        generate_text(3, 60),
    ]
    words = generate_text(4, 700).split()
    texts += [" ".join(words[start : start + 200]) for start in range(0, 500, 17)]
    random.Random(0).shuffle(texts)
    actual = cluster_near_duplicates(
        create_df(spark, [*enumerate(texts)]), block_words=block_words
    )
    assert dict(actual.collect()) == brute_force_clusters(dict(enumerate(texts)))


def test_large_buckets_are_resolved_without_comparing_all_blocks(spark, monkeypatch):
    captured_tiles = []
    original_fn = near_duplicates._remaining_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_remaining_tiles",
        lambda *args: captured_tiles.append(original_fn(*args)) or captured_tiles[-1],
    )
    duplicates = [apply_random_edits(generate_text(1, 120), 1, i) for i in range(1500)]
    shared_prefix_texts = [
        f"{generate_text(2, 60)} {generate_text(100 + i, 40)}" for i in range(1500)
    ]
    df = create_df(
        spark,
        [*enumerate(duplicates + shared_prefix_texts + [generate_text(3, 50)] * 1500)],
    )
    cluster_sizes = to_multiset(
        cluster_near_duplicates(df, block_words=5000).select("class_id")
    )
    assert Counter(cluster_sizes.values()) == {1500: 2, 1: 1500}
    assert [tiles.count() for tiles in captured_tiles] == [0]


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_handles_edge_case_rows(spark, settings, broadcast_keys):
    settings({BROADCAST_KEYS_SETTING: broadcast_keys})
    df = create_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (8, apply_random_edits(dict(EDGE_CASE_ROWS)[2**62], 50)),
            (9, "ONE  id,"),
        ],
    )
    canonical_ids = {2: 1, 3: 1, 2**62: 8, 9: 5}
    expected = [
        (row.doc_id, canonical_ids.get(row.doc_id, row.doc_id)) for row in df.collect()
    ]
    assert to_multiset(cluster_near_duplicates(df)) == Counter(expected)

    deduplicated = drop_near_duplicates(df)
    assert deduplicated.dtypes == df.dtypes and to_multiset(
        deduplicated
    ) <= to_multiset(df)
    assert to_multiset(deduplicated.select("doc_id")) == Counter(
        zip([None, None, -6, 1, 4, 5, 7, 8])
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample):
    table = pq.read_table(sample / "documents.parquet")
    clusters = brute_force_clusters(
        dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    expected = Counter(
        (doc_id, cluster_id, cluster_id != doc_id)
        for doc_id, cluster_id in clusters.items()
    )
    assert to_multiset(queries.near_copy_classes(spark, str(sample))) == expected
