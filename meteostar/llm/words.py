"""Token ids of whole texts, encoding each different word once per Python worker."""

from __future__ import annotations

import os

import numpy as np

WORD_TOKENIZER = "word_bpe_49k.json"
MOST_WORDS = 1_000_000  # words remembered by one worker; then it starts anew
CONTROLS = "\x1c\x1d\x1e\x1f"  # white space to Python's split() but not to the tokenizer

_encoders: dict[str, WordEncoder] = {}


def default_tokenizer() -> str:
    """The word tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class WordEncoder(dict):
    """Maps words to their ids as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and split letters from punctuation, so that a text's ids are
    those of its words in turn. `encode` equals the tokenizer's own result on the whole text.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_WORDS:
            self.clear()
        if word[-1] in ".," and word[-2:-1].isalpha() and word[:-1].isascii():  # others can end in a mark once normalised
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        elif word.isascii() and word.isalpha():  # nothing to normalise or split
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(word)], dtype="<u4").tobytes()
        else:
            ids = self._ids(word)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(c in text for c in CONTROLS):
            return self._ids(text)
        return b"".join(map(self.__getitem__, text.split()))
