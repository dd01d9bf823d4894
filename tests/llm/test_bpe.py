"""The transducer gives the ids and the text of the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from tokenizers import Tokenizer

from dcflow.llm.bpe import Transducer, default_vocabulary, encode_and_decode

# Made-up texts with odd blanks, scripts, contractions and the end marker's own characters.
TEXTS = [
    None, "", " ", "  a  b ", "Don't we'll\n\n  go\t\tnow ", "naïve façade — 東京 🙂🙂", "x<|endoftext|> y <|endoftext|>", "a b  c\x1c d",
    "123 456abc!!! ...", "\r\n \r\n", "'s't 'RE", "a " * 50 + "\n", "aaaaaaaaaaaa" * 300, "thethethethe" * 500, "é" * 40, "<|endoftext|>", "\x00 \x85 ​ z",
]


def test_matches_library(documents):
    library = Tokenizer.from_file(default_vocabulary())
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("abst <|>'.é\n 1") for _ in range(rng.randint(1, 200))) for _ in range(200)]
    texts += ["".join(rng.choice("abcdeinorst") for _ in range(6000)), "".join(rng.choice("!?-=*._") for _ in range(6000))]
    found = {r.doc_id: r for r in encode_and_decode(documents(texts), default_vocabulary()).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), repr(text)[:80]
        assert found[i].n_tokens == len(ids)
        back = library.decode(ids, skip_special_tokens=False)
        assert found[i].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest(), repr(text)[:80]


def test_lookahead_is_short_and_enough():
    coder = Transducer(default_vocabulary())
    assert 1 < coder.lookahead < 10_000
    rng = random.Random(4)
    for letters in ("ab", "estin", "=-", "0123"):
        piece = "".join(rng.choice(letters) for _ in range(3 * coder.lookahead + 500)).encode()
        assert coder.stream([piece])[0] == coder.merge([piece])[0].astype("<u4").tobytes()


def test_empty_table(documents):
    assert encode_and_decode(documents([]), default_vocabulary()).count() == 0
