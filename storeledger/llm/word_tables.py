"""Tokenizing texts through a table of their distinct words.

A byte-pair encoder treats every stretch between white space on its own, so
each distinct stretch is encoded once and the ids are put back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np
from tokenizers import Tokenizer

# White space in the sense of Unicode's White_Space property.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Stretches that a byte-level encoder never joins: a word with the space before it, or white space.
STRETCH = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


class WordTable(dict):
    """Encoded form of each distinct word seen.

    Holds about ``max_words`` entries of ``max_length`` characters in all, since
    texts without spaces are very long words, and as many again of an older
    generation: when the table is full it starts anew, and words that come back
    are taken from the older one, so only words not seen for long are forgotten.
    """

    def __init__(self, tokenizer_json: str, record, max_words: int = 400_000, ends_apart: bool = False, max_length: int = 10_000_000):
        """``ends_apart``: words are bytes, and the tokenizer parts letters from the punctuation behind them."""
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ends = word_ends(self.tokenizer) if ends_apart else None
        self.record = record
        self.max_words = max_words
        self.max_length = max_length
        self.length = 0
        self.ends_apart = ends_apart
        self.older = {}

    def learn(self, words: Iterable) -> None:
        """Make sure that the table has all these words, encoding those that it has not met."""
        words = set(words)
        missing = [w for w in words if w not in self]
        self.length += sum(map(len, missing))
        if len(self) + len(missing) > self.max_words or self.length > self.max_length:
            self.older = dict(self)
            self.clear()
            missing = list(words)
            self.length = sum(map(len, missing))
        ended = {}
        if self.ends_apart:
            for word in missing:
                stem = word.rstrip(b".,;:!?")
                if len(stem) < len(word) and stem[-1:].isalnum() and word not in self.older:
                    ended[word] = stem, word[len(stem) :]
        self._add({w for w in missing if w not in ended}.union(*ended.values()))
        for word, (stem, end) in ended.items():
            self[word] = self[stem] + self[end]

    def _add(self, words: set) -> None:
        """Take words from the older generation, and encode the others."""
        missing = [w for w in words if w not in self]
        known = self.older
        self.update({w: known[w] for w in missing if w in known})
        new = {w: w.decode() if isinstance(w, bytes) else w for w in missing if w not in known}
        if self.ends is not None:
            self._add_plain([w for w, text in new.items() if text.isalpha()])
            new = {w: text for w, text in new.items() if w not in self}
        if new:
            for word, encoding in zip(new, self.tokenizer.encode_batch_fast([*new.values()], add_special_tokens=False), strict=True):
                self[word] = self.record(encoding.ids)

    def _add_plain(self, words: list[bytes]) -> None:
        """Encode words of letters only as one text, which takes a third of the time, and part the ids where words end.

        Nothing is added if the tokenizer cuts any of them into several words.
        """
        ids = self.tokenizer.encode_batch_fast([b"\n".join(words).decode()], add_special_tokens=False)[0].ids
        ends = (np.flatnonzero(self.ends[np.array(ids, np.int64)]) + 1).tolist()
        if len(ends) == len(words):
            self.update({word: self.record(ids[first:end]) for word, first, end in zip(words, [0, *ends], ends, strict=False)})


def word_ends(tokenizer: Tokenizer) -> np.ndarray | None:
    """Whether each id ends a word; None if the vocabulary does not mark the ends of all words."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    # With an ending form of every byte, each word has an end.
    if not suffix or sum(len(piece) == len(suffix) + 1 and piece.endswith(suffix) for piece in vocabulary) < 256:
        return None
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True
    return ends


def byte_pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes each id of a byte-level vocabulary stands for, by id."""
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
    return pieces
