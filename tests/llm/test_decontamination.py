"""Test decontamination against a brute-force reference. The benchmark items are synthetic."""

import re
import tracemalloc
from collections import Counter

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
from tillstream.llm import queries
from tillstream.llm.cgk import ItemIndex, embed
from tillstream.llm.characters import word_hashes
from tillstream.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def benchmark(spark, rows):
    return create_df(spark, list(rows), item_id=pa.int64(), text=pa.string())


def brute_force_leaks(documents, items) -> Counter:
    leaks = Counter()
    for doc_id, text in documents:
        words = tokenize_words(text)
        vocabulary = set(words)
        for item_id, item in (
            (item_id, tokenize_words(text)) for item_id, text in items
        ):
            if 5 * sum(word not in vocabulary for word in item) <= len(item):
                distances = edit_distances(item, words, anywhere=True)
                if 5 * distances.min() <= len(item):
                    leaks[
                        doc_id, item_id, len(item), distances.min(), distances.argmin()
                    ] += 1
    return leaks


def test_embedding_maps_small_edit_distance_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    base, other = rng.integers(1 << 32, size=(2, 201), dtype=np.uint32) | 1
    windows = np.pad([base[:200], np.delete(base, 3), other[:200]], ((0, 0), (0, 1)))
    embeddings = embed(windows, rng.integers(1 << 32, size=(300, 200), dtype=np.uint32))
    shifted_distance, unrelated_distance = np.median(
        (embeddings[..., 1:] != embeddings[..., :1]).sum(axis=0), axis=0
    )
    assert shifted_distance < 15 and unrelated_distance == 300


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_meets_target_recall_at_max_edit_distance(recall):
    items = [
        generate_text(size, size)
        for size in (5, 8, 12, 17, 25, 33, 40, 55, 70, 100, 150, 400)
    ]
    index = ItemIndex(*word_hashes(pa.array(items), symbols=False), 0.2, recall)
    injected_items = [i % len(items) for i in range(1800)]
    texts = [
        f"{generate_text(-row, row % 7)} {apply_random_edits(items[item], len(items[item].split()) // 5, row)} la la"
        for row, item in enumerate(injected_items)
    ]
    matches = index.matches(*word_hashes(pa.array(texts), symbols=False))
    assert np.mean([pair in matches for pair in enumerate(injected_items)]) >= recall


def test_long_item_is_indexed_and_verified_in_bounded_memory():
    words = generate_text(5, 30_000).split()
    edited_words = [
        "changed" if position % 10 == 5 else word for position, word in enumerate(words)
    ]
    texts = [
        f"{generate_text(6, 100)} {' '.join(edited_words)} {generate_text(7, 100)}",
        " ".join(words[:3000]),
    ]
    tracemalloc.start()
    try:
        index = ItemIndex(
            *word_hashes(pa.array([" ".join(words)]), symbols=False), 0.2, 0.99
        )
        matches = index.matches(*word_hashes(pa.array(texts), symbols=False))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches == {(0, 0): (3000, 30_100)}
    assert peak_bytes < 100 << 20


@pytest.mark.parametrize("block_bytes", [1 << 22, 1500])
def test_leaks_match_brute_force_for_any_block_size(spark, block_bytes):
    items = [
        (size, generate_text(1000 + size, size))
        for size in (3, 14, 20, 31, 47, 64, 90, 260)
    ]
    documents = []
    for size, item in items:
        variants = [
            item,
            item.upper().replace(" ", " –\n"),
            apply_random_edits(item, size // 10),
        ]
        variants += [
            apply_random_edits(item, size // 2),
            " ".join(item.split()[: size // 2]),
        ]
        for i, variant in enumerate(variants):
            documents.append(
                f"{generate_text(size, i * 30)} {variant} {generate_text(i, i)}"
            )
    item_words = items[3][1].split()
    documents += [
        " ".join(item_words[:15]),
        " ".join(item_words[15:]),
        f"{items[1][1]} {items[2][1]}",
    ]
    documents = list(enumerate(documents))
    df = create_df(spark, documents).coalesce(1)
    leaks = find_leaks(df, benchmark(spark, items), block_bytes=block_bytes)
    assert to_multiset(leaks.drop("digest")) == brute_force_leaks(documents, items)


def test_handles_edge_case_rows_and_items(spark):
    item = generate_text(77, 30)
    contaminated_rows = [
        (None, item),
        (5, item),
        (9, item),
        (9, item),
        (10, f"{generate_text(8, 100_000)} {item}"),
    ]
    df = create_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, item),
        (4, item),
        (6, item),
        (None, generate_text(78, 9)),
    ]
    leaks = find_leaks(df, benchmark(spark, items))
    assert to_multiset(drop_contaminated(df, leaks)) == to_multiset(
        create_df(spark, EDGE_CASE_ROWS)
    )
    assert to_multiset(build_contamination_report(df, leaks)) == Counter(
        [(doc_id, False, 0, None, None) for doc_id, _ in EDGE_CASE_ROWS]
        + [(doc_id, True, 2, 4, 0) for doc_id, _ in contaminated_rows]
    )


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(create_df(spark, EDGE_CASE_ROWS), benchmark(spark, [])).count() == 0
    )
    assert (
        find_leaks(create_df(spark, []), benchmark(spark, [(1, "an item")])).count()
        == 0
    )


def test_query_matches_brute_force(spark, sample):
    documents, items = (
        list(
            zip(
                *pq.read_table(sample / name, columns=[key, "text"])
                .to_pydict()
                .values()
            )
        )
        for name, key in (
            ("documents.parquet", "doc_id"),
            ("benchmark.parquet", "item_id"),
        )
    )
    leak_counts = Counter(leak[0] for leak in brute_force_leaks(documents, items))
    actual = queries.benchmark_contamination(spark, str(sample)).select(
        "doc_id", "n_items"
    )
    assert leak_counts and dict(actual.collect()) == {
        doc_id: leak_counts[doc_id] for doc_id, _ in documents
    }
