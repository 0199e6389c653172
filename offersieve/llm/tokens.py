"""Token ids of whole texts, encoded word by word through a cache."""

from __future__ import annotations

import os
import re
from array import array

#: Appended to every document.
END_ID = 1

# Words longer than this are encoded but not remembered.
_LONG = 64

# Control characters that Python splits at and the tokenizer takes for symbols.
_ODD_SPACE = re.compile("[\x1c-\x1f\x85]")


def tokenizer_definition(path: str) -> str:
    """The tokenizer's JSON text, read where the job starts, so that executors need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts with a tokenizer whose words, parted by white space, don't affect each other.

    Ids of up to ``cache_words`` words are kept as little-endian 32-bit
    integers, so that the ids of a text are its words' bytes joined. The cache
    starts anew when it is full; results don't depend on it.
    """

    def __init__(self, definition: str, cache_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.cache: dict[str, bytes] = {}
        self.cache_words = cache_words

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without an end id."""
        parts = [[] if _ODD_SPACE.search(text) else text.split() for text in texts]
        if len(self.cache) > self.cache_words:
            self.cache.clear()
        new = list(set().union(*parts).difference(self.cache))
        self.cache.update(zip(new, self._encode(new)))
        word = self.cache.__getitem__
        out = [b"".join(map(word, words)) for words in parts]
        for w in new:
            if len(w) > _LONG:
                del self.cache[w]
        for i, text in enumerate(texts):
            if not parts[i] and text:
                out[i] = self._encode([text])[0]
        return out


_ENCODERS: dict[int, WordEncoder] = {}


def shared_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer, so that later tasks find its cache filled."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]
