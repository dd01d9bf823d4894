"""Components of near-duplicate documents against a brute-force comparison of all pairs."""

from __future__ import annotations

import re

from dcflow.llm.jaccard_join import jaccard_components


def brute_force(rows, n, percent):
    sets = []
    for _, text in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y) and label[i] > label[j]:
                    label[i] = label[j]
                    changed = True
    return {(rows[i][0], len(sets[i]), label[i]) for i in range(len(rows))}


def corpus(sentence):
    base = [sentence(n) for n in (1, 2, 3, 4, 40, 60, 80, 200)]
    texts = list(base)
    boiler = sentence(12)
    for k in range(12):  # chains of edits: neighbours are alike, the ends are not
        words = base[7].split()
        words[5 * k : 5 * k + 3 * k] = ["changed"] * (3 * k)
        texts.append(" ".join(words))
    for t in base[4:]:
        words = t.split()
        texts += [" ".join(words[:-1]), t.upper(), "\t".join(words) + "\n", " ".join(words[:20] + ["new"] + words[20:])]
    texts += [boiler + "\n" + sentence(15) for _ in range(15)]
    texts += [None, "", " \n\t ", "one", "One", "é ü", sentence(20000)]
    return list(enumerate(texts, start=3))


def test_components_match_brute_force(documents, sentence):
    rows = corpus(sentence)
    for n, percent in ((3, 90), (5, 80)):
        found = jaccard_components(documents(rows), n, percent).collect()
        assert len(found) == len(rows)
        assert {tuple(r) for r in found} == brute_force(rows, n, percent)


def test_empty_table_and_blank_rows(documents):
    assert jaccard_components(documents([])).count() == 0
    rows = jaccard_components(documents([None, ""])).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [(0, 0, 0), (1, 0, 1)]


def test_crowd_of_near_copies(documents, sentence):
    words = sentence(60).split()
    rows = []
    for k in range(70):  # all share most shingles; which pairs are alike enough depends on the edits
        copy = list(words)
        for j in range(k % 4):
            copy[(7 * k + 11 * j) % 60] = f"edit{k % 9}"
        rows.append((k, " ".join(copy)))
    found = jaccard_components(documents(rows)).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 3, 90)
