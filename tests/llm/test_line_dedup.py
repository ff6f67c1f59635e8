"""Which occurrence of equal and nearly equal lines stays."""

import random

import duckdb

from vitrine.llm.line_dedup import _alike, without_repeated_lines

SCHEMA = "doc_id long, text string, line string, place int"


def test_first_occurrence_stays(spark):
    rng = random.Random(6)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40))
    long, other = line(), line()
    near = long + " x"  # one short word more
    docs = {
        1: f"Head\n\n{long}\n{other}", 2: f"head\n\nown line two\n{near}", 3: long.upper(), 4: None, 5: "",
        6: "twice\ntwice\nTWICE  ", 7: f"{line()}\nhead ", 8: "word " * 50_000,
    }
    df = spark.createDataFrame([(i, t, "keep", 7) for i, t in docs.items()] + [(None, "Head", "keep", 7)], SCHEMA)
    rows = without_repeated_lines(df).collect()
    got = {r.doc_id: r.text for r in rows}
    assert got[1] == docs[1] and got[4] is None and got[5] == "" and got[None] == "Head" and got[8] == docs[8]
    assert got[3] == "" and got[6] == "twice" and got[7] == docs[7].split("\n")[0]
    assert got[2] in ("\nown line two", f"\nown line two\n{near}")
    assert all((r.line, r.place) == ("keep", 7) for r in rows)


def test_nearly_equal_lines_are_found(spark):
    rng = random.Random(8)
    lines = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(200)]
    docs = list(enumerate(lines)) + [(1000 + i, line[:150] + "x" + line[151:]) for i, line in enumerate(lines)]
    rows = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    removed = {r.doc_id for r in rows if r.removed_lines}
    assert all(i >= 1000 for i in removed)
    assert len(removed) >= 0.6 * len(lines)
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_lines_with_an_exchanged_word_are_found(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    docs = []
    for i in range(400):
        words = [word() for _ in range(rng.randint(6, 30))]
        at = rng.randrange(len(words))
        docs += [(i, " ".join(words)), (1000 + i, " ".join(words[:at] + [word()] + words[at + 1 :]))]
    rows = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    removed = {r.doc_id for r in rows if r.removed_lines}
    assert all(i >= 1000 for i in removed) and len(removed) >= 0.95 * 400


def test_lines_that_differ_from_the_first_of_their_key_are_compared(spark):
    rng = random.Random(4)
    word = lambda k: "".join(rng.choices("abcdefgh", k=k))
    shared = [word(8) for _ in range(20)]
    docs = []
    for i in range(30):  # families that share half of their words, of two near lines each
        own = [word(8) for _ in range(14)]
        docs += [(i, " ".join(shared + own)), (1000 + i, " ".join(shared + own[:-1] + [word(8)]))]
    rows = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if r.removed_lines} == set(range(1000, 1030))


def test_every_line_of_a_large_key_is_compared(spark):
    # Made-up lines that share nearly all their words, but for one so long that only two of them are near each other.
    rng = random.Random(9)
    word = lambda k: "".join(rng.choices("abcdefgh", k=k))
    shared, docs = " ".join(word(6) for _ in range(24)), []
    for i in range(60):
        own = word(150)
        docs += [(i, f"{shared} {own}"), (1000 + i, f"{shared} {own}x")]
    rows = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if r.removed_lines} == set(range(1000, 1060))


def test_long_lines_with_a_frequent_word_are_found(spark):
    rng = random.Random(5)
    docs = []
    for i in range(20):
        words = [w for _ in range(300) for w in ("the", "".join(rng.choices("abcdefgh", k=6)))]
        docs += [(i, " ".join(words)), (1000 + i, " ".join(words[:-3] + ["other"] + words[-2:]))]
    rows = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if r.removed_lines} == set(range(1000, 1020))


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_edit_similarity_equals_brute_force(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 9)))
    typos = [word() + "abcd" for _ in range(20)]
    pairs = [(300, typos, [w + "x" for w in typos])]
    for number in range(300):
        a = [word() for _ in range(rng.randint(5, 25))]
        b = [w for w in a if rng.random() > 0.05]
        b = [rng.choice((w + "x", word())) if rng.random() < 0.2 else w for w in b] + [word()] * rng.randint(0, 2)
        pairs.append((number, a, b))
    got = {r.number for r in _alike(spark.createDataFrame(pairs, "number int, a array<string>, b array<string>"), 0.8).collect()}
    want = set()
    for number, a, b in pairs:
        one, two = " ".join(a), " ".join(b)
        if _distance(one, two) <= 0.2 * max(len(one), len(two)) + 1e-9:
            want.add(number)
    assert got == want and 300 in want and len(want) < len(pairs)


def test_whole_operator_finds_what_a_comparison_of_all_lines_finds(spark):
    """Families of near lines, so that many lines of a key are connected with each other but not with its first line."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(3, 9))) for _ in range(400)]
    lines = []
    for _ in range(60):
        base = rng.choices(words, k=rng.randint(5, 40))
        for _ in range(rng.choice([1, 1, 4, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            lines.append(" ".join(copy))
    rng.shuffle(lines)
    con = duckdb.connect()
    con.execute("CREATE TABLE l AS SELECT unnest(range(len($1))) AS id, unnest($1) AS line", [lines])
    links = con.execute("""
        SELECT a.id, b.id FROM l a JOIN l b ON a.id < b.id
        WHERE levenshtein(a.line, b.line) <= 0.2 * greatest(length(a.line), length(b.line)) ORDER BY ALL""").fetchall()
    first = list(range(len(lines)))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(first[a], first[b])
            changed |= first[a] != least or first[b] != least
            first[a] = first[b] = least
    repeated = {i for i, least in enumerate(first) if i != least}
    rows = without_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    removed = {r.doc_id for r in rows if r.removed_lines}
    assert len(repeated) > 100 and removed <= repeated
    assert len(removed) >= 0.9 * len(repeated)
