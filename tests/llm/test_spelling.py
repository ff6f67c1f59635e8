"""Near words, forms and roots equal those found by comparing all words. All words are made up for the tests."""

import random

from vitrine.llm.spelling import one_edit_apart, spelling_variants, word_counts


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_equals_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaab", "abababab", "bababab", "abababa", "àéîõüÿß"}
    while len(words) < 500:
        word = rng.choice(sorted(words)) if rng.random() < 0.7 else "".join(rng.choices("abcdé", k=rng.randint(4, 9)))
        at = rng.randrange(len(word))
        word = word[:at] + rng.choice(["", "a", "é", "ab"]) + word[at + 1 :]
        if len(word) >= 4:
            words.add(word)
    words = sorted(words)
    want = {(a, b) for a in words for b in words if _one_edit(a, b)}
    got = one_edit_apart(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want


def test_forms_lead_to_the_most_frequent_word(spark):
    counts = [("museums", 2000), ("museumz", 200), ("musumz", 20), ("musumzz", 2), ("musezmz", 21), ("gallery", 5), ("gallerz", 5), (None, 9)]
    table = spark.createDataFrame([(w, n, "x") for w, n in counts], "word string, n long, near string")
    rows = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in spelling_variants(table).collect()}
    assert rows == {
        "museums": (None, "museums", 1, None), "museumz": ("museums", "museums", 3, 2000), "musumz": ("museumz", "museums", 2, 200),
        "musumzz": ("musumz", "museums", 1, 20), "musezmz": (None, "musezmz", 1, None),
        "gallery": (None, "gallery", 1, None), "gallerz": (None, "gallerz", 1, None),
    }


def test_words_of_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "Galleries, GALLERIES; galleries2"), (3, "short Élégance Élégance"), (4, "x" * 100_000 + " " + "x" * 100_000)]
    table = spark.createDataFrame([(*t, "w") for t in texts], "doc_id long, text string, word string")
    assert {tuple(r) for r in word_counts(table).collect()} == {("galleries", 3), ("Élégance", 2), ("x" * 100_000, 2)}
    assert spelling_variants(word_counts(table.limit(0))).count() == 0
