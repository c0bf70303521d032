"""Test merchant name variant matching against a brute-force edit distance check."""

import random
from collections import Counter
from os.path import commonprefix

from tests.support import create_df, collect_sorted_tuples
from tillstream.operators.merchants import merchant_name_variants


def within_one_edit(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left == right[1:] or left[1:] == right


def test_matches_single_edits_at_any_position_in_short_and_long_names(spark):
    rng, names = random.Random(8), []
    for length in (9, 63, 64, 65, 4096, 20_000):
        base_name = "".join(rng.choices("ab\U0001f6d2", k=length))
        for position in rng.choices(
            [0, 63, 64, 4095, 4096, length // 2, length - 1, length], k=25
        ):
            insertion = rng.choice(["", "a", "é"])
            num_deleted = rng.randrange(2)
            names.append(
                base_name[:position] + insertion + base_name[position + num_deleted :]
            )
    counts = Counter(names)
    preferred_names = {
        name: min(
            (-counts[candidate], candidate)
            for candidate in counts
            if within_one_edit(name, candidate)
        )[1]
        for name in counts
    }

    actual_df = merchant_name_variants(
        create_df(spark, "merchant_id string", [(name,) for name in names])
    )
    expected = sorted(
        (name, preferred)
        for name, preferred in preferred_names.items()
        if name != preferred
    )
    assert collect_sorted_tuples(actual_df, "merchant_id", "preferred_name") == expected
