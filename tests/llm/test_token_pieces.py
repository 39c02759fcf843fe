"""Token ids of texts that are cut into pieces, against the tokenizer library on whole texts."""

import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from taxflow.llm.common import tokenizer_file
from taxflow.llm.token_files import Encoder


def _rules():
    return Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")


def test_random_texts_get_the_ids_of_whole_texts():
    rng = random.Random(3)
    # Made-up fragments: white space of all kinds, control characters and a special token written as text.
    parts = [" ", " ", "  ", "   ", "\n", "\r\n", "\t", "\x00", "\x1c", "\x85", "　", "​", "<|endoftext|>", "<", "Ġ", "Ċ",
             "a", "Bc", "the", "ou", "1", ".", ",", "-", "'s", "é", "中", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(10_000)]
    encoder, library = Encoder(_rules(), pieces_remembered=500), Tokenizer.from_str(_rules())
    for start in range(0, len(texts), 250):
        some = texts[start:start + 250]
        for text, ids in zip(some, encoder.encode(some), strict=True):
            assert np.frombuffer(ids, encoder.id_type).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_known_words_are_not_encoded_again_around_line_feeds(monkeypatch):
    encoder = Encoder(_rules())
    encoder.encode(["one two\nthree four", "one four\nthree two"])
    asked = []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: asked.extend(texts) or ids(texts))
    encoder.encode(["one four two\nthree", "one two four\nthree"])
    assert asked == []
