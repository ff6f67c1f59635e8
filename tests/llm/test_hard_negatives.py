"""Hard negatives equal those of a plain search, and packed products are exact. All vectors are made up for the tests."""

import numpy as np
import pytest

from vitrine.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


@pytest.mark.parametrize(("largest", "dimensions"), [(0, 3), (1, 1), (256, 64), (5000, 300), (2**24, 7), (2**28, 5)])
def test_packed_products_are_exact(largest, dimensions):
    rng = np.random.default_rng(largest + dimensions)
    anchors, candidates = (rng.integers(-largest, largest + 1, (n, dimensions)) for n in (7, 23))
    anchors[0] = candidates[0] = -largest
    assert (mining.packed_products(anchors, candidates) == anchors @ candidates.T).all()


def _plain(rows, every):
    """The same by sorting all rows for each anchor."""
    whole = {i: (np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows}
    found = set()
    for anchor in (i for i in whole if i % every == 0):
        vector, label = whole[anchor]
        scores = sorted((-int(vector @ v), i, own == label) for i, (v, own) in whole.items() if i != anchor)
        for positive, positive_id, _ in [s for s in scores if s[2]][:5]:
            fits = [(s, i) for s, i, same in scores if not same and 50 * -positive <= 100 * -s <= 95 * -positive]
            found |= {(anchor, positive_id, rank, i, -positive, -s) for rank, (s, i) in enumerate(fits[:3], 1)}
    return found


def test_equals_a_plain_search_in_blocks_of_any_size(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    rows = [(i, (centres[i % 4] + rng.normal(size=8)).tolist(), int(rng.integers(0, 3))) for i in range(300)]
    rows += [(i, rows[40][1], 1) for i in range(300, 340)]
    odd = [(400, None, 1), (410, [], 1), (420, [1.0] * 8, None), (430, [float("nan")] * 8, 1), (440, [None] * 8, 1),
           (450, [1.0, 2.0], 1), (460, [3e38] * 8, 1), (None, [1.0] * 8, 1), rows[0]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    want = _plain(rows, 10)
    assert len(want) > 50
    assert {tuple(r) for r in mining.hard_negatives(table, every=10).collect()} == want
    monkeypatch.setattr(mining, "ANCHORS", 9)
    monkeypatch.setattr(mining, "CANDIDATES", 70)
    monkeypatch.setattr(mining, "MOST_SCORES", 100)
    assert {tuple(r) for r in mining.hard_negatives(table, every=10).collect()} == want


def test_no_rows_and_no_partners(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0], 2, "")], SCHEMA)
    assert mining.hard_negatives(alone).count() == 0
