"""Places of secrets against the same patterns in Python. All credentials are made up."""

import random
import re
import string

from vitrine.llm.secret_scan import KINDS, secret_places

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def by_form(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text or "") if len(m[0]) >= 32]
    return sorted(found)


def test_forms_are_found_in_place(spark):
    rng = random.Random(5)
    pieces = ["token", " = ", ": ", "'", "API_key", "apikey=", "password:", "short", "longer_value1", "AKIA", "AKIA" + "Q7" * 7,
              "0f" * 15, "ab" * 20, "é😀", "\n", " ", "secret=secret=", ".", "AKIAAKIAAKIAB"]
    docs = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 30)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "é " * 50_000 + "token=abcdefgh9"), (5, docs[5][1])]
    got = secret_places(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, token string")).collect()
    rows = sorted((r.doc_id, [tuple(s) for s in r.secrets if s.kind < 3]) for r in got)
    assert rows == sorted((i, by_form(t)) for i, t in docs)
    assert secret_places(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_random_tokens_are_told_from_others(spark):
    rng = random.Random(7)
    key = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(32, 48))) + "7a"
    plain = lambda: "-".join(rng.choices(["section", "chapter", "appendix", "introduction", "summary"], k=5)) + "-2"
    docs = [(i, f"see {key() if i % 2 else plain()} there") for i in range(400)]
    got = secret_places(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = {r.doc_id for r in got if r.secrets}
    assert all(KINDS[s.kind] == "random" for r in got for s in r.secrets)
    assert sum(i % 2 for i in found) >= 180 and sum(1 - i % 2 for i in found) <= 10


def test_a_log_full_of_tokens_is_read_in_one_pass(spark):
    rng = random.Random(3)
    token = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=24)) + "7a"
    text = " ".join(f"é{token()} token={i:08d}" for i in range(60_000))
    secrets = secret_places(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().secrets
    known = [tuple(s) for s in secrets if s.kind == 0]
    assert known == [s for s in by_form(text) if s[1] == 0] and len(known) == 60_000
    tokens = [text[s.start:s.end] for s in secrets if s.kind == 3]
    assert len(tokens) > 54_000 and all(len(t) == 26 and t.endswith("7a") for t in tokens)
