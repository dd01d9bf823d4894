"""Token files give back every document's ids, by key."""

from __future__ import annotations

import zlib

import numpy as np
from tokenizers import Tokenizer

from dcflow.llm import perfect_hash
from dcflow.llm.bpe import default_vocabulary
from dcflow.llm.token_files import read_documents, write_shards
from dcflow.sources.sinks import new_output_folder


def test_round_trip_with_odd_rows(spark, documents, sentence):
    library = Tokenizer.from_file(default_vocabulary())
    texts = [None, "", " ", "a  b\n", "x<|endoftext|> y", "é 東京 🙂", sentence(9000)] + [sentence(k % 40) for k in range(300)]
    rows = [(7 * i - 50, t) for i, t in enumerate(texts)] + [(None, "no id"), (13, "same id"), (13, "same id again")]
    folder = new_output_folder(spark, "test")
    manifest = write_shards(documents(rows).repartition(5), folder, default_vocabulary())
    assert manifest.agg({"documents": "sum"}).first()[0] == len(rows)
    expected = []
    for i, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((i, len(ids), zlib.crc32(ids.tobytes())))
    found = read_documents(documents([*rows, (999_999, "stranger"), (8, "stranger")]), folder).collect()
    order = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])
    assert sorted([(r.doc_id, r.n_tokens, r.ids_crc32) for r in found], key=order) == sorted(expected, key=order)
    start = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens
    ids = [r.doc_id for r in sorted(found, key=lambda r: r.start) if r.doc_id is not None]
    assert ids == sorted(ids)


def test_empty_table(spark, documents):
    folder = new_output_folder(spark, "test")
    write_shards(documents([]), folder, default_vocabulary())
    assert read_documents(documents([(1, "a")]), folder).count() == 0


def test_perfect_hash_is_minimal_and_tells_strangers():
    keys = np.random.default_rng(1).choice(1 << 40, 20_000, replace=False)
    index = perfect_hash.build(keys[:10_000])
    assert sorted(perfect_hash.find(index, keys[:10_000])) == list(range(10_000))
    assert (perfect_hash.find(index, keys[10_000:]) == -1).all()
