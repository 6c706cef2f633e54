"""Token ids of whole texts under a word-level BPE tokenizer that drops white space.

Such a tokenizer never looks across a blank or a line break, so a text's ids are the ids of its
words one after another. Words repeat, so each worker keeps the ids of the words it met first.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

CACHED_WORDS = 1_000_000
CACHED_LENGTH = 48
ID = np.dtype("<u4")
LATIN_END = "\u0250"


class WordEncoder(dict):
    """Encodes texts to little-endian 32-bit ids; as a dict it remembers words."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = self.tokenizer.model.tokenize
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, word: str) -> bytes:
        # The tokenizer lowers case and cuts between a letter and a stop, so longer forms reuse the plain word's ids.
        # A lower-case İ ends in a combining dot, which takes the stop after it into its token.
        if word[-1:] in (".", ",") and word[-2:-1].isalpha() and word[-2] != "İ":
            ids, kept = self[word[:-1]] + self[word[-1]], 8
        elif word.isalpha() and "Σ" not in word and (lower := word.lower()) != word:
            ids, kept = self[lower], 8
        elif word.isalpha() and max(word) < LATIN_END:
            # Nothing is left to normalize or to cut in a lower-case Latin word, so it goes straight to the merges.
            spelled = word if word.isascii() else self.spell(word)[0][0]
            ids, kept = np.array([t.id for t in self.merge(spelled)], ID).tobytes(), CACHED_LENGTH
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, ID).tobytes()
            kept = CACHED_LENGTH
        if len(self) < CACHED_WORDS and len(word) <= kept:
            self[word] = ids
        return ids

    def ids(self, text: str | None, end: int) -> bytes:
        """The ids of a text followed by the end id; a null text counts as empty."""
        words = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words)) + end.to_bytes(4, "little")


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """An encoder for a tokenizer file; one per Python worker."""
    return WordEncoder(tokenizer_file)
