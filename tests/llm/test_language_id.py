"""Held-out accuracy on invented texts, and texts without a language."""

import random

from vitrine.llm.language_id import recognised, train_language_model

WORDS = {"en": "the of and which thing house through would", "fr": "le les une très maison être avec où", "de": "der die und nicht straße über durch haus"}


def test_unseen_texts_are_recognised(spark):
    rng = random.Random(3)
    text = lambda lang, n: " ".join(rng.choices(WORDS[lang].split(), k=n))
    rows = [(i, text(lang, rng.randint(3, 60)), lang, "x") for i in range(600) for lang in [rng.choice(list(WORDS))]]
    schema = "doc_id long, text string, lang string, score string"
    model = train_language_model(spark.createDataFrame([*rows[:400], (1, None, "en", ""), (2, "x", None, ""), (3, "", "de", "")], schema))
    odd = [(-1, None, "en", ""), (-2, "", "en", ""), (-3, "123 _!", "en", ""), (-4, "漢字", "en", ""), (-5, text("fr", 100_000), None, ""), (-5, "où", "", "")]
    got = recognised(spark.createDataFrame(rows[400:] + odd, schema), model).collect()
    wanted = {r[0]: r[2] for r in rows}
    normal = [r for r in got if r.doc_id >= 0]
    assert sum(r.lang_pred == wanted[r.doc_id] for r in normal) >= 0.98 * len(normal)
    assert sum(r.accepted for r in normal) >= 0.97 * len(normal)
    assert all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[-i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and not by_id[-1].accepted
    assert by_id[-4].lang_pred in WORDS and by_id[-5].lang_pred == "fr"


def test_without_labels_nothing_is_recognised(spark):
    rows = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    assert train_language_model(rows) is None and train_language_model(rows.limit(0)) is None
    assert recognised(rows, None).first().lang_pred == "und"
