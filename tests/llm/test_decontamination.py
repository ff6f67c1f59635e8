"""Benchmark hits against a brute-force search over all windows."""

import random
import re

from vitrine.llm.decontamination import benchmark_hits

DOCS = "doc_id long, text string, items string, passage string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, span=10):
    out = {}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, passage in items:
            theirs = words(passage)
            n = min(span, len(theirs))
            for i in range(len(theirs) - n + 1) if n else ():
                for j in range(len(own) - n + 1):
                    if own[j : j + n] == theirs[i : i + n]:
                        hit |= set(range(j, j + n))
                        found.add(str(item_id))
        out[doc_id] = (len(own), len(hit), sorted(found))
    return out


def test_hits_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = ["été", "Straße", "a1", "THE", "the", "x", "y", "z", "of"]
    text = lambda n: rng.choice([" ", ", ", "\n", "-"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 30]))) for i in range(20)] + [(20, None), (21, ""), (3, text(12)), (22, "unique")]
    docs = [(i, " ".join([text(rng.randint(0, 40)), rng.choice(items)[1] or "", text(5)])) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "..."), (63, text(30_000)), (64, items[4][1].upper()), (65, "Unique!")]
    got = benchmark_hits(
        spark.createDataFrame([(d, t, "extra", "extra") for d, t in docs], DOCS),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    want = brute_force([d for d in docs if d[0] != 63], items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got if r.doc_id != 63} == want
    assert next(r for r in got if r.doc_id == 63).n_words == 30_000


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c", "", ""), (1, "a b c", "", ""), (None, "a b c", "", "")], DOCS)
    assert [tuple(r)[1:3] for r in benchmark_hits(docs, none).collect()] == [(3, 0)] * 3
    item = spark.createDataFrame([(5, "b c")], "item_id long, text string")
    assert [tuple(r)[1:] for r in benchmark_hits(docs, item).collect()] == [(3, 2, ["5"])] * 3
    assert benchmark_hits(docs.limit(0), item).count() == 0
