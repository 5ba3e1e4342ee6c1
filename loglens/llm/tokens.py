"""Token ids and token counts from vocabulary files of public tokenizers.

Every tokenizer here treats some places of a text as borders that no token
crosses. Texts are cut at such *safe borders* into short pieces, each distinct
piece is encoded once by the tokenizer's own library, and its result is
remembered: the ids of a text are the ids of its pieces in order, exactly as the
library gives them for the whole text. A text in which the borders are not safe
(it spells a special token, or holds a control character that counts as white
space for one library only) is encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

_LONE_SPACE = re.compile(r"(?<!\s) (?!\s)")
_SPACE_BESIDE_SPACE = re.compile(r" \s|\s ")
_PIECE_SPACE = re.compile(r"(?<=[^ ]) (?=[^ ])")
_FIRST = "\x1c"


class PieceCache(dict):
    """What the library returns for pieces of text, for the pieces seen last."""

    LIMIT = 1_000_000

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the pieces that are new, each once, in one batch."""
        if len(self) > self.LIMIT:
            self.clear()
        new = list(set().union(*texts).difference(self))
        for start in range(0, len(new), 20_000):
            part = new[start:start + 20_000]
            self.update(zip(part, self.encode(part), strict=True))


class JsonTokenizer:
    """Ids of a ``tokenizers`` JSON file, each text's as little-endian integers.

    Holds for files whose tokens begin at a single space (byte-level BPE), or that
    drop white space; the file's own settings tell which.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unsafe = [*special, *"\x1c\x1d\x1e\x1f\x85"]
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str("a b")
        self.drops_space = all(" " not in piece and "Ġ" not in piece for piece, _ in split)
        self.mark = " ~ " if self.drops_space else "\n"
        self.mark_id, = self._ids(self.mark)
        self.not_plain = re.compile(r"\s|~" if self.drops_space else r"(?!\A )\s")
        self.cache = PieceCache(self._encode)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece; plain ones go to the library as long texts with marks between them.

        A piece that holds the mark's own character at any place is encoded by itself.
        """
        if not self.drops_space:
            pieces = [p[1:] if p[:1] == _FIRST else f" {p}" for p in pieces]
        found = dict.fromkeys(pieces, b"")
        plain = [p for p in found if p and not self.not_plain.search(p)]
        for start in range(0, len(plain), 500):
            part = plain[start:start + 500]
            ids = np.array(self._ids(self.mark.join(part)), "<u4")
            ends = [*np.flatnonzero(ids == self.mark_id).tolist(), len(ids)]
            begin, data = 0, ids.tobytes()
            for piece, end in zip(part, ends, strict=True):
                found[piece] = data[4 * begin:4 * end]
                begin = end + 1
        for piece in set(found).difference(plain):
            found[piece] = np.array(self._ids(piece), "<u4").tobytes()
        return [found[p] for p in pieces]

    def pieces(self, text: str) -> list[str]:
        if self.drops_space:
            return text.split()
        cut = _LONE_SPACE.split(text) if _SPACE_BESIDE_SPACE.search(text) else text.split(" ")
        cut[0] = _FIRST + cut[0]
        return cut

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers."""
        cut = [None if any(map(text.__contains__, self.unsafe)) else self.pieces(text) for text in texts]
        self.cache.learn([pieces for pieces in cut if pieces])
        return [np.array(self._ids(text), "<u4").tobytes() if pieces is None
                else b"".join(map(self.cache.__getitem__, pieces))
                for text, pieces in zip(texts, cut, strict=True)]


class PieceCounter:
    """Numbers of tokens by a ``sentencepiece`` model, without begin and end marks.

    No piece of such a vocabulary holds a word border inside, and each text gets a
    border put before it; so a text can be cut at single spaces, which then go.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        inner = any("▁" in self.model.id_to_piece(i).lstrip("▁")
                    for i in range(self.model.get_piece_size()))
        self.safe = not inner and self.model.encode("a b") == [
            *self.model.encode("a"), *self.model.encode("b")]
        self.cache = PieceCache(self._encode)

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def pieces(self, text: str) -> list[str]:
        if not self.safe or "▁" in text:
            return [text]
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return _PIECE_SPACE.split(text)
        return text.split(" ")

    def counts(self, texts: list[str]) -> list[int]:
        cut = [self.pieces(text) for text in texts]
        self.cache.learn(cut)
        return [sum(map(self.cache.__getitem__, pieces)) for pieces in cut]


@lru_cache(maxsize=2)
def json_tokenizer(path: str) -> JsonTokenizer:
    """The tokenizer of a file, loaded once per Python process."""
    return JsonTokenizer(path)


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The counter of a model file, loaded once per Python process."""
    return PieceCounter(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
