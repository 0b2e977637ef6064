"""Fast encoding of whole texts with a BPE tokenizer of the ``tokenizers`` library.

A BPE tokenizer never merges across the pieces its pre-tokenizer cuts, so the ids of a text are those
of its pieces in a row. Pieces repeat: each worker encodes one when it first meets it and then looks it up.
Python's ``re`` cuts the pieces, and normalises texts if the tokenizer does. Its idea of letters, digits and lower case can
differ from the tokenizer's for rare characters, so each character is compared once; a text with one on
which they differ is encoded by the library as a whole, and so is one that spells out a special token.
"""

from __future__ import annotations

import re
import struct
import unicodedata

import numpy as np
from tokenizers import Tokenizer

#: How byte-level tokenizers cut a text, with white space and without it.
PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
WORD_PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Pieces remembered by one worker; beyond this its memory starts afresh.
REMEMBERED = 1_000_000

# Byte-level vocabularies write each byte as one visible character: itself, or one from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SHOWN = {b: chr(0x100 + i) for i, b in enumerate(b for b in range(0x100) if b not in _VISIBLE)}

_encoders: dict[tuple[str, bool], TextEncoder] = {}


class TextEncoder(dict):
    """Ids of texts as little-endian unsigned integers of ``dtype``, for one tokenizer file.

    As a dictionary it holds the ids of each piece met so far. With ``plain``, a text that spells out a special token is ordinary text.
    """

    def __init__(self, path: str, plain: bool = False) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.pattern = PIECE if self.tokenizer.pre_tokenizer.pre_tokenize_str(" ") else WORD_PIECE
        self.alike: dict[str, bool] = {}
        # What the library must see in its text: special tokens, and the few ASCII characters that it cuts otherwise.
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special += [c for c in map(chr, range(0x80)) if not self._alike(c)]

    def _normalised(self, text: str) -> str:
        return text if self.tokenizer.normalizer is None else unicodedata.normalize("NFC", text).lower()

    def _alike(self, char: str) -> bool:
        """Whether Python and the tokenizer take ``char`` for the same kind of character."""
        if char not in self.alike:
            own, cuts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer.pre_tokenize_str
            theirs = [own.normalize_str(p) if own else p for p in (f"a{char}a", f"1{char}1", f"!{char}!", f"a{char}")]
            ours = [self._normalised(p) for p in (f"a{char}a", f"1{char}1", f"!{char}!", f"a{char}")]
            self.alike[char] = all(
                [s for _, s in cuts(t)] == [m.span() for m in self.pattern.finditer(o)] and (t == o or char.isspace())
                for t, o in zip(theirs, ours))
        return self.alike[char]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if piece.isascii() and piece.isprintable():
            shown = piece.replace(" ", _SHOWN[0x20])
        else:
            shown = "".join(_SHOWN.get(b) or chr(b) for b in piece.encode())
        ids = [t.id for t in self.model.tokenize(shown)]
        found = self[piece] = struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)
        return found

    def _encode(self, text: str) -> bytes:
        if not any(s in text for s in self.special) and (text.isascii() or all(map(self._alike, set(text)))):
            return b"".join(map(self.__getitem__, self.pattern.findall(self._normalised(text))))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def __call__(self, texts: list[str]) -> list[bytes]:
        return list(map(self._encode, texts))


def text_encoder(path: str, plain: bool = False) -> TextEncoder:
    """The encoder for a tokenizer file, kept for the life of the worker."""
    if (path, plain) not in _encoders:
        _encoders[path, plain] = TextEncoder(path, plain)
    return _encoders[path, plain]
