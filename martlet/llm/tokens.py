"""Token ids of texts by a public tokenizer, one encoding per distinct word."""

from __future__ import annotations

import os
import unicodedata
from array import array

# Words that a task remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 300_000


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, all other bytes, in
    order, for the characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in plain]
    return {**{byte: chr(byte) for byte in plain},
            **{byte: chr(256 + i) for i, byte in enumerate(others)}}


class WordTokens:
    """Encodes texts with a tokenizer that never joins tokens across white space.

    Holds for byte-level tokenizers that lower-case, drop white space and cut
    texts into words before merging. Natural text repeats its words, so most
    are looked up instead of merged again. The ids equal those of encoding a
    whole text.
    """

    def __init__(self, tokenizer_file: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._merge = self._tokenizer.model.tokenize
        self._letters = byte_letters()
        self._known: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """Ids of UTF-8 ``text`` as unsigned little-endian 32-bit integers."""
        # Special tokens are written with "<|" and matched before lower-casing.
        words = (text if b"<|" in text else text.lower()).split()
        try:
            return b"".join(map(self._known.__getitem__, words))
        except KeyError:
            missing = {word for word in words if word not in self._known}
            if len(self._known) + len(missing) > REMEMBERED_WORDS:
                self._known.clear()
                missing = set(words)
            for word in missing:
                self._known[word] = self._encode_word(word)
            return b"".join(map(self._known.__getitem__, words))

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        # Sigma alone is lower-cased by its place in a word; here letters stand alone.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        if text.isalpha():
            ids = [token.id for token in self._merge(
                text if text.isascii() else "".join(map(self._letters.__getitem__, text.encode())))]
        elif text[-1] in ",." and text[:-1].isalpha():
            # After a letter, a comma or full stop is a token of its own.
            stem, mark = word[:-1], word[-1:]
            for part in (stem, mark):
                if part not in self._known:
                    self._known[part] = self._encode_word(part)
            return self._known[stem] + self._known[mark]
        else:
            ids = self._tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return array("I", ids).tobytes()
