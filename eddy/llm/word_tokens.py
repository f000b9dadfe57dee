"""Token ids of words, remembered between tasks.

Subword tokenisers that never join text across white space give a text the ids of its words, one
after the other.  Most words of a corpus repeat, so each worker encodes a word once and keeps its
ids in flat arrays.  The memory is bounded: a full table is emptied before the next slice of texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit
from tokenizers.pre_tokenizers import Sequence as Steps

from eddy.llm.words import Slice, ragged

#: Words remembered by one worker, about 50 bytes each.
MAX_WORDS = 1_000_000

#: Letters beyond a to z, in lower case, that have one code point in any normal form: Latin, Greek and Cyrillic ones.
_LETTERS = "ß-öø-įı-ňŋ-žά-ώа-џ"

#: The token ids of a list of words, one after the other, and how many each word has.
Encoded = tuple[np.ndarray, np.ndarray]


def flat(ids: Sequence[Sequence[int]]) -> Encoded:
    """The id lists of words as arrays."""
    return np.fromiter(chain.from_iterable(ids), dtype=np.uint32), np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))


class WordTokens:
    """``encode`` turns a list of words into their token ids and the number of these for each word.

    Words are told apart by 64-bit hashes.
    """

    def __init__(self, encode: Callable[[list[str]], Encoded], max_words: int = MAX_WORDS):
        self._encode, self._max = encode, max_words
        self._clear()

    def _clear(self) -> None:
        self._keys, self._numbers = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)
        self._begins = self._counts = np.zeros(0, dtype=np.int64)

    def numbers(self, part: Slice) -> np.ndarray:
        """The number of each word of a slice; numbers hold until the next call."""
        if len(self._keys) > self._max:
            self._clear()
        distinct, place, which = np.unique(part.hashes(), return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, distinct)
        known = np.append(self._keys, np.uint64(0))[at] == distinct
        known[at == len(self._keys)] = False
        numbers = np.zeros(len(distinct), dtype=np.int64)
        numbers[known] = self._numbers[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            starts, sizes = part.starts[place[new]], part.ends[place[new]] - part.starts[place[new]] + 1
            # Each word with the byte after it, which a line end replaces.
            data = part.data[np.minimum(ragged(starts, sizes), len(part.data) - 1)]
            data[np.cumsum(sizes) - 1] = ord("\n")
            ids, counts = self._encode(data[:-1].tobytes().decode("utf-8").split("\n"))
            self._begins = np.append(self._begins, len(self._ids) + np.cumsum(counts) - counts)
            self._counts = np.append(self._counts, counts)
            self._ids = np.append(self._ids, ids)
            numbers[new] = len(self._keys) + np.arange(len(new))
            self._keys = np.insert(self._keys, at[new], distinct[new])
            self._numbers = np.insert(self._numbers, at[new], numbers[new])
        return numbers[which]

    def lengths(self, numbers: np.ndarray) -> np.ndarray:
        """How many tokens each word has."""
        return self._counts[numbers]

    def tokens(self, numbers: np.ndarray) -> np.ndarray:
        """Token ids of words given by their numbers."""
        return self._ids[ragged(self._begins[numbers], self._counts[numbers])]


def lowercase_bpe(path: str) -> Callable[[list[str]], Encoded]:
    """Word encoder of a tokeniser file that lower-cases and splits words by kind of character.

    Words of ASCII characters and common letters are split here by the same pattern, all at once, and their pieces go
    straight to the merge table.  All others take the tokeniser's whole path.
    """
    tokenizer = Tokenizer.from_file(path)
    merges = Tokenizer(tokenizer.model)
    merges.pre_tokenizer = Steps([CharDelimiterSplit(" "), ByteLevel(add_prefix_space=False, use_regex=False)])
    # Tokens are spelt with one character for each byte.
    sizes = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        sizes[i] = len(token.removesuffix(tokenizer.model.end_of_word_suffix or ""))
    other = re.compile(f"[^\n!-~{_LETTERS}]|<\\|")
    pieces = re.compile(f"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-z{_LETTERS}]+|[0-9]|[^\\sa-z0-9{_LETTERS}]+")

    def tokens(distinct: list[str]) -> Encoded:
        """Of pieces, which are told apart by their lengths in bytes."""
        text = " ".join([*distinct, ""])
        ids = np.array(merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
        ends = np.flatnonzero(np.frombuffer(text.encode(), dtype=np.uint8) == ord(" ")) - np.arange(len(distinct))
        return ids, np.diff(np.searchsorted(np.cumsum(sizes[ids]), ends) + 1, prepend=0)

    def merged(text: str) -> Encoded:
        """Of lower-cased words that each end in a line end."""
        found = pieces.findall(text)
        number = {piece: k for k, piece in enumerate(dict.fromkeys(["\n", *found]))}
        ids, counts = tokens(list(number)[1:]) if len(number) > 1 else flat([])
        counts = np.append(0, counts)
        which = np.fromiter(map(number.__getitem__, found), dtype=np.int64, count=len(found))
        return (ids[ragged((np.cumsum(counts) - counts)[which], counts[which])],
                np.diff(np.cumsum(counts[which])[which == 0], prepend=0))

    def encode(words: list[str]) -> Encoded:
        text = "\n".join([*words, ""]).lower()
        # Only a capital sigma has a lower case that depends on its neighbours.
        if not other.search(text) and "Σ" not in "".join(words):
            return merged(text)
        simple = [not other.search(w.lower()) and "Σ" not in w for w in words]
        ids, counts = merged("".join([f"{w.lower()}\n" for w, s in zip(words, simple, strict=True) if s]))
        rest = [w for w, s in zip(words, simple, strict=True) if not s]
        more, lengths = flat([e.ids for e in tokenizer.encode_batch_fast(rest, add_special_tokens=False)])
        # Back in the order of ``words``.
        place = np.argsort(np.argsort(~np.array(simple), kind="stable"))
        counts = np.concatenate((counts, lengths))
        return np.concatenate((ids, more))[ragged((np.cumsum(counts) - counts)[place], counts[place])], counts[place]
    return encode
