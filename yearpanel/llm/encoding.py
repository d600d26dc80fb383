"""Token ids of texts from a tokenizer file, with repeated words encoded once."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: Characters that ``str.split`` takes for blanks and Unicode does not.
_SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")

#: Marks that a word may end in. Apostrophes are not among them: they start suffixes such as 's.
_ENDINGS = ".,;:!?$%&*#"

_PROBES = ("one two", "A$$$ re%%% that.*** of,### it!! so;&&&", "One,  two.\nthree", "1 2 34", "é ß\tx", "don't 'll", ". . .")


def default_tokenizer(name: str) -> str:
    """Path of tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Remembered(dict[str, bytes]):
    """Results of ``compute`` by text; looking up a new text computes it.

    ``forget`` empties the table once it holds more than ``limit`` results.
    """

    def __init__(self, compute: Callable[[str], bytes], limit: int):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, text: str) -> bytes:
        found = self[text] = self._compute(text)
        return found

    def forget(self) -> None:
        if len(self) > self._limit:
            self.clear()


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, without added special tokens.

    Where the tokenizer folds case and never lets a token reach across blanks
    or from a word into the marks after it, a text's ids are
    the ids of its parts in turn, so each part is encoded once and remembered.
    A few probes check that; other tokenizers get every text whole.
    """

    def __init__(self, path: str, remembered: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._words = Remembered(self.encode_whole, remembered)
        self._pieces = Remembered(self._piece, remembered)
        self._by_piece = all(
            self.encode_whole(p) == b"".join(self._piece(x) for x in p.split()) for p in _PROBES
        )

    def encode_whole(self, text: str) -> bytes:
        """Ids of ``text`` from the tokenizer in one go, with nothing remembered."""
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        word = piece.rstrip(_ENDINGS)
        # Python lower-cases a capital sigma by its place in the word. Some letters
        # turn into a letter and a loose mark, which then joins the marks after them.
        if word.isalpha() and "Σ" not in word and unicodedata.normalize("NFC", word.lower()).isalpha():
            return self._words[word.lower()] + (self._words[piece[len(word) :]] if word != piece else b"")
        return self.encode_whole(piece)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; a missing text is empty."""
        if not text:
            return b""
        if not self._by_piece or _SEPARATOR_CONTROLS.search(text):
            return self.encode_whole(text)
        self._pieces.forget()
        self._words.forget()
        return b"".join(map(self._pieces.__getitem__, text.split()))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of ``path``, kept for the later tasks of a Python worker."""
    return TextEncoder(path)
