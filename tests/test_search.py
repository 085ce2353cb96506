import random

import pytest

from tests.support import rows
from wickwork.operators.search import find_first_above


@pytest.mark.parametrize("block_items", [4, 64])
def test_find_first_above_matches_linear_search(spark, block_items):
    rng = random.Random(block_items)
    spiky = [int(rng.paretovariate(0.7)) for _ in range(60)]
    heights = {"rising": list(range(60)), "spiky": spiky, "one": [5], "none": []}
    items = [
        (group, pos, height, -pos)
        for group, series in heights.items()
        for pos, height in enumerate(series)
    ]
    queries = [
        (group, rng.randint(0, 61), rng.randint(0, 70), n)
        for group in heights
        for n in range(150)
    ]

    def linear_search(group, start, threshold, _):
        return next(
            (
                -pos
                for pos, height in enumerate(heights[group][start:], start)
                if height > threshold
            ),
            None,
        )

    result = find_first_above(
        spark.createDataFrame(
            queries, "group string, place long, height long, number int"
        ),
        spark.createDataFrame(
            items, "group string, place long, height long, value int"
        ),
        ["group"],
        block_items,
    )
    assert sorted(rows(result), key=str) == sorted(
        ((*query, linear_search(*query)) for query in queries), key=str
    )
