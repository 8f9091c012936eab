"""Token ids of whole texts from the token ids of their words.

The tokenizers served here drop white space and never look across it, so a text's ids are
its words' ids in a row, and each distinct word of a task needs encoding only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Marks that form one piece of their own after a word's letters. ``<`` may begin a special token.
_MARKS = b"!\"#$%&'()*+,-./:;=>?@[\\]^_`{|}~"
#: Words that a task remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 600_000


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cut(ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Concatenated ids as one string of 32-bit integers for each length."""
    data, ends = ids.astype("<i4").tobytes(), np.cumsum(lengths) * 4
    return [data[a:b] for a, b in zip((ends - 4 * lengths).tolist(), ends.tolist())]


def line_starts(words: list[str]) -> np.ndarray:
    """Where each word begins when they are joined by one character."""
    return np.cumsum([0, *(len(word) + 1 for word in words[:-1])])


class WordEncoder:
    """Encodes texts word by word, and new words piece by piece.

    ``encode_pieces`` gives the ids of each new piece as 32-bit integers; a piece is what the
    tokenizer given by ``definition``, its file's content, cuts words into. A word of plain
    ASCII letters is one piece in lower case, and marks after its letters are another.
    """

    def __init__(self, definition: str, encode_pieces: Callable[[list[str]], list[bytes]]):
        self.tokenizer, self.encode_pieces = Tokenizer.from_str(definition), encode_pieces
        special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        self.special = {content: np.array([i], "<i4").tobytes() for content, i in special.items()}
        self.borders = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self.words: dict[bytes, bytes] = {}
        self.pieces = dict(self.special)

    def _split(self, words: list[str]) -> list[list[str]]:
        """The pieces of each word. White space parts words, so many are split as one text."""
        normal = self.tokenizer.normalizer.normalize_str("\n".join(words)).split(" ")
        if len(normal) != len(words):  # one of them holds other white space
            half = len(words) // 2
            if half:
                return self._split(words[:half]) + self._split(words[half:])
            normal = [" ".join(normal)]
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(normal))
        word = np.searchsorted(line_starts(normal), [at for _, (at, _) in pieces], side="right") - 1
        found: list[list[str]] = [[] for _ in words]
        for k, (piece, _) in zip(word.tolist(), pieces):
            found[k].append(piece)
        return found

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of words not met before."""
        pieces, others = {}, []
        for word in words:
            if word.isalpha():
                pieces[word] = [word.lower().decode()]
            elif (letters := word.rstrip(_MARKS)).isalpha():
                pieces[word] = [letters.lower().decode(), word[len(letters):].decode()]
            else:
                others.append(word)
        plain = [word for word in others if b"<" not in word or not self.borders.search(word.decode())]
        for start in range(0, len(plain), 4096):
            part = plain[start:start + 4096]
            pieces.update(zip(part, self._split([word.decode() for word in part])))
        for word in others:
            if word not in pieces:
                parts = [[part] if part in self.special else self._split([part])[0]
                         for part in self.borders.split(word.decode()) if part]
                pieces[word] = list(chain.from_iterable(parts))
        new = list(set(chain.from_iterable(pieces.values())).difference(self.pieces))
        self.pieces.update(zip(new, self.encode_pieces(new)))
        known = self.pieces
        self.words.update((word, known[own[0]] if len(own) == 1 else b"".join(map(known.__getitem__, own))) for word, own in pieces.items())

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row as 32-bit integers, and the number of ids of each text."""
        split = [(text or "").encode().split() for text in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        if len(self.pieces) > REMEMBERED_WORDS:
            self.pieces = dict(self.special)
        new = list(set(chain.from_iterable(split)).difference(self.words))
        if new:
            self._learn(new)
        ids = [b"".join(map(self.words.__getitem__, words)) for words in split]
        return np.frombuffer(b"".join(ids), "<i4"), np.array([len(x) // 4 for x in ids], np.int64)
