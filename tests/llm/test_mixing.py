"""Targets against the rule carried out step by step; copies against their targets."""

import random
import re

import pytest

from vitrine.llm.mixing import mixed_documents, source_mix, source_targets


def shared_out(sizes, weights=(5, 2, 1), most=3.0):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] >= most * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= set(over)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 100, "é": 5, "z": 3000, None: 7}, {"a": 5}, {"a": 0, None: 0}, {"a": 0, "b": 9}, {None: 1, "b": 1, "a": 100},
])
def test_targets_follow_the_rule(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(shared_out(sizes))


def test_copies_come_near_the_targets(spark):
    rng = random.Random(2)
    # No document is so long that taking it or leaving it alone misses its source's target.
    docs = [(i, " \t".join(["w"] * min(500, int(rng.paretovariate(1.2) * 5))), rng.choice(["a", "b", "b", "b", None]), "x") for i in range(3000)]
    docs += [(3000, None, "a", "x"), (3001, "", "new", "x"), (3002, "\xa0 one", "b", "x"), (3002, "\xa0 one", "b", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, target string")
    first = sorted(map(tuple, source_mix(df).collect()), key=str)
    assert first == sorted(map(tuple, source_mix(df.repartition(3)).collect()), key=str)
    size = {d[0]: len(re.findall(r"[^\x20\x09-\x0D]+", d[1] or "")) for d in docs}
    source = {d[0]: d[2] for d in docs}
    taken, target = {}, {}
    for doc_id, words, _, goal, copies in first:
        assert words == size[doc_id] and copies <= 3
        taken[source[doc_id]] = taken.get(source[doc_id], 0) + words * copies
        target[source[doc_id]] = goal
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 1 for s in target)
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns
    assert mixed.count() == sum(r[4] for r in first)
