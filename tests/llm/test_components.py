"""Components of random graphs and of a long chain."""

import random

import pytest

from vitrine.llm.components import connected_components


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(60)],
    [(random.Random(i).randint(0, 150), random.Random(-i).randint(0, 150)) for i in range(1, 110)],
    [(0, i) for i in range(1, 500)] + [(700, 7)], [(3, 3)], [],
])
def test_components(spark, links):
    root = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(root.items())
