"""All stages of the corpus pipeline, one after another, on odd rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from athlete_load.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id int, kind string, row_key int"


def rows():
    rnd = random.Random(8)
    words = {lang: ["".join(rnd.choices(letters, k=rnd.randrange(2, 9))) for _ in range(200)]
             for lang, letters in {"en": "etaoinsh", "xx": "zqjkvwyü"}.items()}
    texts = [(lang, " ".join(rnd.choices(words[lang], k=rnd.randrange(20, 60)))) for lang in list(words) * 40]
    texts += [texts[0], texts[0], ("en", None), ("en", ""), ("en", "12 34"), (None, "\n".join(words["en"]) * 200),
              ("en", texts[2][1] + " write to someone@mail.example now")]
    return [(i, text, lang, f"s{i % 2}", len(text or ""), 1, "k", 2) for i, (lang, text) in enumerate(texts)] + [
        (3, texts[3][1], texts[3][0], "s1", 1, 1, "k", 2), (None, texts[5][1], "xx", None, 1, 1, "k", 2)]


def test_stages_on_odd_rows(spark):
    docs, kept = spark.createDataFrame(rows(), SCHEMA).repartition(3), {}
    for name, stage in corpus_pipeline.STAGES:
        docs, _ = stored(stage(spark, docs, ""))
        kept[name] = docs.collect()
        assert docs.columns[:8] == [c.split()[0] for c in SCHEMA.split(", ")]
    ids = {name: [r["doc_id"] for r in found] for name, found in kept.items()}
    assert len(ids["language"]) == len(rows()) - 3 and not {82, 83, 84} & set(ids["language"])  # no letters
    assert not {80, 81} & set(ids["near_copies"]) and ids["near_copies"].count(3) == 1  # copies
    assert None in ids["near_copies"] and 85 in ids["near_copies"]
    text = {r["doc_id"]: r["text"] for r in kept["personal_data"]}
    assert text[86].endswith("write to <EMAIL> now")
    assert len(ids["token_ids"]) == len(ids["mixing"]) > 0 and all(r["piece_ids"] for r in kept["token_ids"])


def test_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs, _ = stored(stage(spark, docs, ""))
        assert docs.count() == 0
