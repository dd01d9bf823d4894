"""Planted benchmark passages are found, clean texts are left alone."""

from __future__ import annotations

from dcflow.llm.decontaminate import find_leaks, prepare


def test_exact_and_changed_passages(spark, documents, sentence):
    items = [(i, sentence(30 + i)) for i in range(12)]
    benchmark = spark.createDataFrame([*items, (50, None), (51, ""), (None, "x")], "item_id long, text string")
    changed = items[3][1].split()
    changed[4:12:2] = ["other"] * 4
    texts = [sentence(200) + " " + items[k][1].upper() + "\n" + sentence(100) for k in range(3)]
    texts += [sentence(50) + " " + " ".join(changed) + " " + sentence(50), None, "", items[5][1]]
    clean = [sentence(300) for _ in range(200)]
    docs = documents(texts + clean)
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, prepare(docs, benchmark)).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3), (6, 5)}
    assert find_leaks(docs, prepare(docs, benchmark.limit(0))).count() == 0
    assert find_leaks(documents([]), prepare(documents([]), benchmark)).count() == 0


def test_item_copied_into_many_documents(spark, documents, sentence):
    """Its words are frequent then, and still find it."""
    item = sentence(30)
    benchmark = spark.createDataFrame([(1, item), (2, sentence(30))], "item_id long, text string")
    docs = documents([f"{sentence(60)} {item} {sentence(60)}" if i % 5 == 0 else sentence(150) for i in range(100)])
    found = find_leaks(docs, prepare(docs, benchmark)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 1) for i in range(0, 100, 5)]


def test_long_item(spark, documents, sentence):
    """No short passage is like the whole of it."""
    item = sentence(600)
    docs = documents([f"{sentence(100)} {item} {sentence(100)}", *(sentence(300) for _ in range(40))])
    found = find_leaks(docs, prepare(docs, spark.createDataFrame([(1, item), *((i, sentence(40)) for i in range(2, 400))], "item_id long, text string")))
    assert [(r.doc_id, r.item_id, r.common) for r in found.collect()] == [(0, 1, 1.0)]
