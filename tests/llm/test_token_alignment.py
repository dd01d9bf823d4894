"""Token alignment against a direct comparison of byte offsets. All texts are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dcflow.llm import token_alignment
from dcflow.llm.bpe import byte_letters, default_vocabulary
from dcflow.llm.token_alignment import align, align_tokens, default_pieces


def direct(texts):
    """Expected row of every text, token by token."""
    a, letters = Tokenizer.from_file(default_vocabulary()), byte_letters()
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=default_pieces())
    groups = []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        names = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids_b, names)]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            groups.append([])
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        own, low = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            own.append(([i for i, e in zip(ids_a, ends_a) if low < e <= end], [i for i, e in zip(ids_b, ends_b) if low < e <= end]))
            low = end
        groups.append(own)
    links = [[(x, y) for xs, ys in g for x in xs for y in ys] for g in groups]
    count = defaultdict(int)
    for own in links:
        for pair in set(own):
            count[pair] += 1
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for g, own in zip(groups, links):
        text = ";".join(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}" for xs, ys in g)
        yield (
            sum(len(xs) for xs, _ in g), sum(len(ys) for _, ys in g), len(g), len(own),
            sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own), text,
        )


def test_skipping_finds_all_shared_ends():
    rng = np.random.default_rng(3)
    for density in (0.05, 0.5, 0.98):
        a = np.flatnonzero(rng.random(3000) < 0.5)
        b = np.union1d(a[rng.random(len(a)) < density], np.flatnonzero(rng.random(3000) < 0.1))
        a, b = np.append(a, 3000), np.append(b, 3000)
        cuts_a, cuts_b = align(a, b)
        shared = np.intersect1d(a, b)
        assert (a[cuts_a - 1] == shared).all() and (b[cuts_b - 1] == shared).all()


def test_equals_direct_comparison(documents, sentence, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 2000)
    texts = [
        None, "", " ", "  ", "a", " a", "a ", "a  b", "tab\tand\nline\n\n end", "élève über 東京 наука 😀", "é x y", "ﬁ ½ ① ",
        "<|endoftext|> <s> plain </s>", "a ▁ b", "▁", "nul\x00byte", "repeat repeat repeat", "repeat repeat repeat", "x" * 3000,
        *[sentence(n) for n in (1, 5, 60, 400)], sentence(50) + "  " + sentence(50),
    ]
    docs = documents(texts).withColumnRenamed("source", "groups").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, default_vocabulary(), default_pieces()).collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(direct(texts)):
        assert found[i] == expected, repr(texts[i])[:60]


def test_folder_of_documents(spark, small_dir):
    rows = {r.doc_id: r for r in token_alignment.document_alignments(spark, small_dir).collect()}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    for (i, _), (*numbers, groups) in zip(docs, direct([d.text for d in docs]), strict=True):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(rows[i])[1:] == (*numbers, digest)


def test_no_documents(documents):
    assert align_tokens(documents([]), default_vocabulary(), default_pieces()).count() == 0
