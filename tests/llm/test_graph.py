"""Connected components by one task and by rounds."""

from __future__ import annotations

import random

import pytest

from capsight.llm.graph import components


@pytest.mark.parametrize("most", [1_000_000, 60])
def test_components(spark, most):
    rng = random.Random(3)
    nodes = rng.sample(range(-5000, 100_000), 900)
    edges = [(a, b) for a, b in zip(nodes[:200], nodes[1:200])] + [(nodes[300], n) for n in nodes[301:500]]
    edges += [(rng.choice(nodes[500:]), rng.choice(nodes[500:])) for _ in range(220)]
    label = {n: n for e in edges if e[0] != e[1] for n in e}
    for a, b in edges:
        if a != b:
            low, high = sorted((label[a], label[b]))
            label = {n: low if x == high else x for n, x in label.items()}
    rng.shuffle(edges)
    table = spark.createDataFrame([*edges, edges[0], (5, None), (None, 5), (7, 7)], "a long, b long").repartition(5)
    found = components(table, most).collect()
    assert len(found) == len(label) and dict(map(tuple, found)) == label
    assert components(table.limit(0), most).count() == 0
