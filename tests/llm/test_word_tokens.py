"""Token ids of words against the tokeniser itself.  All words are made up for the tests."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from eddy.llm.word_tokens import WordTokens, lowercase_bpe
from eddy.llm.words import slices

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_odd_words_have_the_ids_of_the_tokeniser():
    rng, odd = random.Random(1), "aAbéÉßΣσςиИй0159'!?<|>*-_stdrevé½²İ中\x1f"
    letters = [c for c in map(chr, range(0x21, 0x600)) if not c.isspace()]
    words = [f"{a}{c}{b}" for c in letters for a, b in (("", ""), ("a", "b"), ("1", "!"), (c, "'s"))]
    words += ["".join(rng.choices(odd, k=rng.randint(1, 9))) for _ in range(20_000)] + ["<|endoftext|>", "a<|startoftext|>b"]
    part, encoder = next(slices(pa.array([" ".join(words)]))), WordTokens(lowercase_bpe(PATH))
    numbers = encoder.numbers(part)
    want = [e.ids for e in Tokenizer.from_file(PATH).encode_batch_fast(words, add_special_tokens=False)]
    assert encoder.lengths(numbers).tolist() == [len(ids) for ids in want]
    assert encoder.tokens(numbers).tolist() == np.concatenate(want).tolist()


def test_new_words_take_less_time_than_in_the_tokeniser():
    rng, syllables = random.Random(2), "an er in tion ou th sh né êt ço für ión ñu ea re st".split()
    words = sorted({"".join(rng.choices(syllables, k=rng.randint(2, 5))) + rng.choice(["", ",", "."]) for _ in range(150_000)})
    tokenizer, encoder, took = Tokenizer.from_file(PATH), WordTokens(lowercase_bpe(PATH)), [time.process_time()]
    want = sum(len(e.ids) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False))
    took.append(time.process_time())
    assert encoder.lengths(encoder.numbers(next(slices(pa.array([" ".join(words)]))))).sum() == want
    took.append(time.process_time())
    assert took[2] - took[1] < took[1] - took[0], took
