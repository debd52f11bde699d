"""Texts encoded piece by piece get the ids that the library gives to whole texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from aqualake.llm.common import tokenizer_text
from aqualake.llm.tokens import TextEncoder

# Parts of made-up texts: white space of all kinds, marks, letters and a special token's string.
PLAIN = [" ", "\n", "a", "1", "'s", "!"]
ODD = [*PLAIN, "\t", "\r", "\x1c", "\0", " ", "　", "é", "漢", "<|endoftext|>"]


@pytest.mark.parametrize("parts", [PLAIN, ODD])
def test_pieces_give_the_ids_of_whole_texts(parts):
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)] + [None, ""]
    whole = Tokenizer.from_str(tokenizer_text())
    whole.encode_special_tokens = True
    expected = [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    # Small limits, so that pieces are forgotten and met again.
    assert list(TextEncoder(tokenizer_text(), max_pieces=300, batch_chars=500).encode(texts)) == expected


def test_frequent_pieces_are_kept_when_memory_is_short():
    encoder = TextEncoder(tokenizer_text(), max_pieces=40, batch_chars=1)
    texts = [f"often again word{k}" for k in range(200)]
    list(encoder.encode(texts))
    assert {"often", " again"} <= set(encoder.known) and len(encoder.known) < 60
