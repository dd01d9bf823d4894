"""Language and quality models on made-up texts whose classes are known."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dcflow.llm import language_id, quality

SYLLABLES = {"aa": ["ka", "to", "ri", "na"], "bb": ["schl", "ung", "ver", "eit"], "cc": ["éa", "oux", "tre", "ç"]}


def texts(rng, lang, n):
    return [" ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))) for _ in range(n)]


def test_language_by_held_out_accuracy(spark, documents):
    rng = random.Random(2)
    rows = [(t, lang) for lang in SYLLABLES for t in texts(rng, lang, 60)] + [(None, "aa"), ("text", None)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    fresh = [(t, lang) for lang in SYLLABLES for t in texts(rng, lang, 30)]
    odd = [None, "", "123 !!", "ΩЖ 漢字 ΩЖ 漢字 ΩЖ 漢字", texts(rng, "bb", 1)[0] * 3000]
    found = {r.doc_id: r for r in language_id.identify(documents([t for t, _ in fresh] + odd), model).collect()}
    assert all(found[i].lang_pred == lang and found[i].accepted for i, (_, lang) in enumerate(fresh))
    assert all(0 <= r.score <= 1 for r in found.values())
    n = len(fresh)
    assert [found[n + i].lang_pred for i in range(3)] == ["und"] * 3
    assert not found[n + 3].accepted and found[n + 4].lang_pred == "bb"
    nothing = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert language_id.identify(documents(["word"]), nothing).first().lang_pred == "und"


def test_quality_by_held_out_accuracy(spark, documents):
    rng = random.Random(2)
    good = texts(rng, "aa", 160)
    bad = [" ".join(w + "%%%" for w in t.split()) if i % 2 else " ".join([t.split()[0]] * 30) for i, t in enumerate(texts(rng, "aa", 160))]
    rows = [(t, 1) for t in good[:120]] + [(t, 0) for t in bad[:120]] + [("no label", None), (None, 0)]
    weights = quality.train(spark.createDataFrame(rows, "text string, label int"))
    found = quality.score(documents(good[120:] + bad[120:] + [None, "", good[0] * 2000]), weights).orderBy("doc_id").collect()
    assert all(r.score > 0.5 for r in found[:40]) and all(r.score < 0.5 for r in found[40:80])
    assert all(0 <= r.score <= 1 for r in found) and len(found) == 83
    assert quality.score(documents([]), weights).select(F.max("score")).first()[0] is None
