"""Test data and helpers for the corpus tests. All text is synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba be di do ka ki la lo ma mi na no pa ri sa so ta te vu wé".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label ids digest pretoken times count class_id bucket pivot words root node item_id "
    "contaminated n_tokens start payload sha1 original block shard held_out"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences totalling ``num_words`` synthetic words, with some recurring short words."""
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [10, 1, 1])[0])
    return " ".join(words)


def apply_random_edits(text: str, num_edits: int, seed: int = 0) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        new_word = f"zz{rng.randrange(10**9)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return " ".join(words)


def junk(text: str, seed: int) -> str:
    """Return a low-quality variant of the text: all caps, a keyword list or a few repeated words."""
    words = text.split()
    all_caps = " ".join(f"{word.upper()}!!" for word in words)
    repetitive = " ".join(word for word in words[:4] for _ in range(len(words) // 4))
    return random.Random(seed).choice([all_caps, " | ".join(words), repetitive])


def insulting(text: str, seed: int) -> str:
    """Insert two synthetic insults into the text, plus one more per 40 words."""
    rng, words = random.Random(seed), text.split()
    for _ in range(2 + len(words) // 40):
        insult = rng.choice(
            ["grubwit", "Snorf!", "muckheap", "dolt,", "fudgel", "numpty"]
        )
        words.insert(rng.randrange(len(words) + 1), insult)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (None, "A row without an id."),
    (None, None),
    (4, "The same row twice."),
    (4, "The same row twice."),
    (5, "One id,"),
    (5, "two texts."),
    (-6, "It's 12½ °C — they'll say 你好 😀\x00\x1f 　 'Tis<|endoftext|> over  "),
    (2**62, generate_text(0, 120_000)),
    (7, "x" * 50_000),
]


def create_df(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns (default: ``doc_id`` and ``text``).

    Also adds ``CONFLICTING_COLUMNS`` to expose column name collisions.
    """
    schema = pa.schema(column_types or {"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: F.lit("unrelated")
        for name in CONFLICTING_COLUMNS
        if name not in schema.names
    }
    return spark.createDataFrame(table).withColumns(extra_columns)


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset of tuples, converting list values to tuples."""
    return Counter(
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in df.toArrow().to_pylist()
    )


def edit_distances(source, target, *, anywhere: bool = False) -> np.ndarray:
    """Return the last row of the Levenshtein distance matrix.

    With ``anywhere``, a match may start at any position in ``target`` at no cost.
    """
    offsets, target = np.arange(len(target) + 1), np.array(
        [hash(symbol) for symbol in target]
    )
    row = offsets * (not anywhere)
    for index, symbol in enumerate(source, 1):
        row = np.append(
            index, np.minimum(row[1:] + 1, row[:-1] + (target != hash(symbol)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row
