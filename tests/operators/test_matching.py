"""Test connected components against a reference that merges sets one edge at a time."""

import random

from tests.support.compare import assert_rows_equal
from tests.support.rows import table
from tillhouse.operators.matching import group_linked_keys


def test_groups_long_chains_and_large_stars_across_partitions(spark, as_if_large):
    rng = random.Random(4)
    ids = rng.sample(range(-1000, 1000), 700)
    chain_ids = ids[:120]
    star_ids = ids[120:400]
    other_ids = ids[400:]
    pairs = [
        (node, f"link{index + offset}")
        for index, node in enumerate(chain_ids)
        for offset in (0, 1)
    ]
    pairs += [(node, "clerk") for node in star_ids] * 2
    pairs += [
        (rng.choice(other_ids), rng.choice([None, f"box{rng.randrange(150)}"]))
        for _ in range(500)
    ]

    components = {node: {node} for node, _ in pairs}
    first_node_by_value = {}
    for node, value in pairs:
        if value is not None:
            merged = (
                components[node]
                | components[first_node_by_value.setdefault(value, node)]
            )
            components.update(dict.fromkeys(merged, merged))

    components_df = group_linked_keys(
        table(spark, "id bigint, email string", pairs), "id", "email"
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )
