"""Byte-level BPE of single pieces, exactly as the ``tokenizers`` library does it.

A text is cut into pieces (words with their leading space, numbers, symbols, white space), and each
piece is merged on its own.  Texts that hold added tokens, or characters whose class the installed
pattern engine sees differently, are left to the library as a whole."""

from __future__ import annotations

import json
import re
from functools import lru_cache

from tokenizers import Tokenizer

PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
REMEMBERED = 100_000  # pieces that a task keeps
WORDS = 400_000  # words that a task keeps, about 80 MB of them


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable ones themselves, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBpe:
    """The tokenizer described by the JSON text ``spec``."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        if data["model"]["type"] != "BPE" or (data["pre_tokenizer"] or {}).get("type") != "ByteLevel" \
                or data["pre_tokenizer"]["add_prefix_space"] or data["normalizer"]:
            raise ValueError("a byte-level BPE tokenizer without normaliser and prefix space is needed")
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        vocab = data["model"]["vocab"]
        letters = byte_letters()
        value = {c: b for b, c in enumerate(letters)}
        self.letters = dict(enumerate(letters))
        self.tokenize = self.library.model.tokenize
        self.token_bytes = [b""] * (max([*vocab.values(), *(t["id"] for t in data["added_tokens"])]) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(value[c] for c in token)
        for t in data["added_tokens"]:
            self.token_bytes[t["id"]] = t["content"].encode()
        added = "|".join(re.escape(t["content"]) for t in data["added_tokens"])
        self.has_added = re.compile(added).search if added else lambda text: None
        self.same, self.other = set(), set()  # characters that PIECES classes as the library does, or not

    def plain(self, text: str) -> bool:
        """Whether the text can be cut with PIECES; otherwise the library has to encode it whole."""
        if not self.same.issuperset(text):
            for c in set(text) - self.same - self.other:
                sample = f"a{c}1{c}!"
                cut = [sample[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(sample)]
                (self.same if cut == PIECES.findall(sample) else self.other).add(c)
            if not self.other.isdisjoint(text):
                return False
        return not self.has_added(text)

    def whole(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def merge(self, piece: str) -> list[int]:
        """Token ids of one piece."""
        return [t.id for t in self.tokenize(piece.encode().decode("latin-1").translate(self.letters))]


class WordTable(dict):
    """What a task remembers of each word, taken with the space before it.

    Where every space of a text stands before a word, its words can be looked up as they are split at the
    spaces; only new words are cut into pieces.  Subclasses say what a piece or a text is worth."""

    def __init__(self, tokenizer: ByteBpe, known: dict | None = None):
        super().__init__(known or {})
        self.tokenizer, self.known = tokenizer, known or {}
        self.piece = lru_cache(maxsize=REMEMBERED)(self.piece)

    def piece(self, piece: str):
        raise NotImplementedError

    def total(self, values):
        raise NotImplementedError

    def word(self, word: str):
        return self.total(map(self.piece, PIECES.findall(" " + word)))

    def __missing__(self, word: str):
        value = self.word(word)
        if len(self) >= len(self.known) + WORDS:
            self.clear()
            self.update(self.known)
        self[word] = value
        return value

    def of_text(self, text: str):
        """The text's value, or None if the library has to encode it whole."""
        if not self.tokenizer.plain(text):
            return None
        if LOOSE_SPACE.search(text):
            return self.total(map(self.piece, PIECES.findall(text)))
        start, *words = text.split(" ")
        return self.total([*map(self.piece, PIECES.findall(start)), *map(self.__getitem__, words)])


@lru_cache(maxsize=2)
def load(spec: str) -> ByteBpe:
    """The tokenizer of ``spec``, kept for the next task of the same worker."""
    return ByteBpe(spec)
