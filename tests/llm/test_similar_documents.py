"""Classes and links against all pairs compared one by one."""

import random
import re

from vitrine.llm import similar_documents as similar


def brute_force(docs):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"\w+", (text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else None
    links = {d: set() for d in sets}
    for a in sets:
        for b in sets:
            if a != b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(b)
    root = {d: d for d in sets}
    for _ in sets:
        root = {d: min([root[d], *(root[x] for x in links[d])]) for d in sets}
    return {d: (root[d], len(links[d])) for d in sets}


def test_links_and_classes(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 16)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    docs = []
    for size in (1, 1, 2, 3, 60, 5, 1):
        base = rng.choices(words, k=rng.randint(120, 300))
        for copy in range(size):
            own = list(base)
            for _ in range(copy % 4):
                own[rng.randrange(len(own))] = rng.choice(words)
            docs.append((len(docs), " ".join(own)))
    docs += [(100, None), (101, ""), (102, "one two"), (103, "One, two!"), (104, docs[0][1]), (105, "..."), (106, " ".join(words * 60))]
    df = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, component string, block int")
    assert {r.doc_id: (r.class_id, r.n_links) for r in similar.similar_documents(df).collect()} == brute_force(docs)
    assert similar.similar_documents(df.limit(0)).count() == 0


def test_paths_are_shortened_until_pairs_are_found():
    length = similar.path_length(0.8, 0.99)
    assert 1 - (1 - 0.8**length) ** similar.TREES >= 0.99 > 1 - (1 - 0.8 ** (length + 1)) ** similar.TREES
