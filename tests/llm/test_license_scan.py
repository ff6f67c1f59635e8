"""Places of licence names against a search word by word."""

import random
import re

from vitrine.llm.license_scan import NOTICES, license_places


def test_names_are_found_wherever_their_words_stand(spark):
    rng = random.Random(1)
    vocabulary = ["GNU", "General", "public", "license", "Apache", "CC", "by", "MIT", "été", "the"]
    docs = [(i, rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(150)]
    docs += [(150, None), (151, ""), (152, "Licensed under the MIT License"), (153, "word " * 40_000 + "cc-by"), (152, "mit license")]
    got = license_places(spark.createDataFrame([(*d, "x", "x") for d in docs], "doc_id long, text string, words string, index string"))
    names = {n.label: n.text.split() for n in NOTICES if n.name}
    want = []
    for doc_id, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        want.append((doc_id, len(words), sorted(
            (i, label) for label, name in names.items() for i in range(len(words)) if words[i : i + len(name)] == name
        )))
    assert sorted((r.doc_id, r.n_words, [(p.start, p.label) for p in r.places if p.name]) for r in got.collect()) == sorted(want)


def test_notices_need_their_key_phrase(spark):
    text = "Permission is hereby granted, free of charge, to every person obtaining a copy of this software"
    rows = license_places(spark.createDataFrame([(1, text), (2, text.replace("hereby", ""))], "doc_id long, text string")).collect()
    found = {r.doc_id: [(p.label, round(p.share, 3)) for p in r.places] for r in rows}
    assert found == {1: [("mit", round(15 / 16, 3))], 2: []}
    assert license_places(spark.createDataFrame([], "doc_id long, text string")).count() == 0
