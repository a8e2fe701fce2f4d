"""Byte-level BPE encoding by forced-boundary splitting.

A merge can only join two bytes that stand side by side inside some token of
the vocabulary. Where a text has a byte pair that occurs in no token, no token
can cross: the text may be cut there, the pieces encoded on their own and the
ids concatenated.

Texts are cut twice. First before white space that follows other text: the tokenizer's
own word splitting starts afresh there, so pieces also split into words as they do
inside the whole text. If a vocabulary has a token that crosses such a place, texts of
that vocabulary are encoded whole. Then each word is cut at all its byte pairs that no
token holds, which keeps long runs of scripts without blanks in short fragments.

Pieces repeat far more often than texts, so each worker keeps the ids of the first
``KEPT_PIECES`` pieces that it meets, the frequent ones among them. The bound limits
memory and changes no result.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

KEPT_PIECES = 400_000
WORDS = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def inner_pairs(tokens: Iterable[bytes]) -> set[tuple[int, int]]:
    """Every pair of neighbouring bytes inside a token."""
    return {pair for token in tokens for pair in zip(token, token[1:])}


class PieceEncoder(dict):
    """Ids (little-endian unsigned 32-bit) of pieces, texts and back."""

    def __init__(self, path: str):
        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        letters = byte_alphabet()
        self.special = {t.content: i for i, t in self.whole.get_added_tokens_decoder().items()}
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in self.whole.get_vocab(with_added_tokens=False).items()
                 if token not in self.special}
        self.table = {i: token for token, i in ranks.items()}
        self.table |= {i: token.encode() for token, i in self.special.items()}
        self.core = tiktoken.Encoding("pieces", pat_str=WORDS, mergeable_ranks=ranks,
                                      special_tokens={})
        # Tokens of white space alone can't reach into the text before a cut.
        self.pairs = inner_pairs(ranks)
        crossing = inner_pairs(t for t in ranks if not t.decode(errors="replace").isspace())
        certain = not any(pair[1] in b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f " for pair in crossing)
        self.encode_word = self.core._core_bpe.encode_single_piece
        self.pieces = re.compile(r"\s*\S+|\s+" if certain else r"(?s).+").findall

    def __missing__(self, piece: str) -> bytes:
        word = piece[1:] if piece[0] == " " else piece
        if word.isalpha():
            raw = piece.encode()
            # Most words have no such place.
            ids = (self.encode_word(raw) if self.pairs.issuperset(zip(raw, raw[1:]))
                   else [i for part in self.fragments(raw) for i in self.encode_word(part)])
        elif word[:-1].isalpha() and not word[-1].isalnum():
            return self._keep(piece, self[piece[:-1]] + self[piece[-1]])  # a word and its comma
        elif piece[0] == "\n" and piece[1:].isalpha():
            return self._keep(piece, self["\n"] + self[piece[1:]])
        else:
            ids = self.core.encode_ordinary(piece)
        return self._keep(piece, struct.pack(f"<{len(ids)}I", *ids))

    def fragments(self, word: bytes) -> list[bytes]:
        """A word cut at every byte pair that no token holds."""
        cuts = [k for k, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.pairs]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _keep(self, piece: str, packed: bytes) -> bytes:
        if len(self) < KEPT_PIECES:
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; null and empty texts have none."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, self.pieces(text)))

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.table.__getitem__, np.frombuffer(ids, "<u4").tolist())
                        ).decode("utf-8", errors="replace")


@lru_cache(maxsize=4)
def encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and vocabulary."""
    return PieceEncoder(path)
