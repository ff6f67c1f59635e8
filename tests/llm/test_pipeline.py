"""What each stage takes out of a small corpus, and that clean documents stay. All texts are made up."""

import random

import corpus_pipeline


def test_stages_take_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(12)
    words = [("".join(rng.choices("abcdefghilmnorst", k=rng.randint(3, 8)))) for _ in range(3000)]
    text = lambda n: "\n".join(" ".join(rng.choices(words, k=25)) for _ in range(n))
    passage = " ".join(rng.choices(words, k=20))
    docs = {i: text(6) for i in range(60)}
    docs |= {100: docs[1], 101: docs[2].replace(" ", "  "), 102: "123 456", 103: None, 104: text(2) + " " + passage, 105: docs[3] + "\nown last words"}
    rows = [(i, t, "en", f"src{i % 2}", len(t or ""), "x") for i, t in docs.items()]
    folder = str(tmp_path / "in")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, paths string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    seen = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, folder).checkpoint()
        assert seen.columns == ["doc_id", "text", "lang", "source", "n_chars", "paths"]
        kept.append({r.doc_id for r in seen.collect()})
    clean = set(range(60))
    assert kept[0] == set(docs) - {102, 103} and kept[1] == kept[0] - {100, 101}
    assert kept[2] == kept[1] and kept[3] == clean | {105}
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in mixed} <= kept[3] and mixed
