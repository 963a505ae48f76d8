"""Token ids of texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import tiktoken

# The vocabulary's pattern for cutting text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's one special token.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256


def tokenizer_folder(folder: str | None) -> str:
    """The folder of vocabulary files: `folder`, or the one that TOKENIZER_DIR names on this machine."""
    return folder or os.environ["TOKENIZER_DIR"]


class Encoder(dict):
    """Encodes texts to little-endian 32-bit ids and remembers the ids of words.

    A word with one space before it is cut off from its neighbours by PATTERN
    unless more white space touches it, so its ids do not depend on them.
    """

    MOST_WORDS, LONGEST_WORD = 300_000, 40

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.marks = {mark: self._plain(mark) for mark in ".,;:!?"}

    def _plain(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise KeyError(word)
        if word[-1] in self.marks and word[:-1].isalpha():
            ids = self[word[:-1]] + self.marks[word[-1]]  # PATTERN cuts letters from marks
        else:
            ids = self._plain(" " + word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self.MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode_special(self, text: str) -> bytes:
        """Like `encode`, but END_OF_TEXT in the text is its own id, as the vocabulary's tokenizer has it."""
        return array("I", [END_OF_TEXT_ID]).tobytes().join(map(self.encode, text.split(END_OF_TEXT)))

    def encode(self, text: str) -> bytes:
        """The ids of a text, in which END_OF_TEXT is ordinary characters; so its id can part texts."""
        first, *others = text.split(" ")
        if not first or first[-1].isspace():
            return self._plain(text)
        try:
            return self._plain(first) + b"".join([self[word] for word in others])
        except KeyError:
            return self._plain(text)


@lru_cache(maxsize=1)
def encoder(folder: str | None = None) -> Encoder:
    return Encoder(os.path.join(tokenizer_folder(folder), RANK_FILE))
