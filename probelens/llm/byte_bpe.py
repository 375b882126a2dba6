"""Byte-level BPE encoding and decoding with a public vocabulary of ranked byte strings.

A text is cut into pieces by the vocabulary's split pattern. A piece that is itself in the
vocabulary is one token; any other starts as single bytes, and the adjacent pair of lowest
rank, leftmost first, is merged until none has a rank. A segment tree over the piece's byte
positions holds the leftmost minimum rank of all live pairs: its root names the next merge,
and each merge updates only the three leaves at the merged pair and its live neighbours, and
their ancestors. Many short pieces are merged together, one tree per array row.

Null and empty texts give no tokens.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import regex
from pyspark.sql import DataFrame

from probelens.llm.texts import Slice, per_text

# The split pattern published with the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces remembered by each Python worker; beyond it, the memory starts anew.
REMEMBERED = 250_000

_WIDE = re.compile(r" (\s|$)")
_NONE = np.int64(2**62)
_LONG = 512
# Larger slices let more new pieces be merged at once.
_SLICE = 2 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a file with one base64 string and rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Encodes and decodes texts; tokens are little-endian unsigned 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.pattern = ranks, pattern
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        order = np.array(sorted(pairs), np.int64)
        self.pairs = np.append(order, np.int64(-1) ^ np.int64(-(2**63)))
        self.merged = np.append(np.array([pairs[k] for k in order.tolist()], np.int64), _NONE)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.byte_ranks = self._rank(np.repeat(self.bytes, 256), np.tile(self.bytes, 256)).reshape(256, 256)
        self._start()

    def __getstate__(self) -> tuple:
        return self.ranks, self.pattern, self.pairs, self.merged, self.bytes, self.byte_ranks

    def __setstate__(self, state: tuple) -> None:
        self.ranks, self.pattern, self.pairs, self.merged, self.bytes, self.byte_ranks = state
        self._start()

    def _start(self) -> None:
        self.split = regex.compile(self.pattern).findall
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.known: dict[str, bytes] = {}

    def _whole(self) -> dict[str, bytes]:
        """Pieces that are one token."""
        found = {}
        for token, rank in self.ranks.items():
            try:
                found[token.decode()] = rank.to_bytes(4, "little")
            except UnicodeDecodeError:  # part of a character, never a whole piece
                continue
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Tokens of each text. They are looked up by word where possible, else by piece.

        With the published pattern a blank before a visible character always begins a piece,
        so a text is cut there first; where blanks stand before white space, only the pattern
        tells the pieces.
        """
        pieces, blank_first, cut = set(), set(), []
        for text in texts:
            if self.pattern != PATTERN or _WIDE.search(text) or "\0" in text:
                words = self.split(text)
                pieces.update(words)
            else:
                words = text.replace(" ", "\0 ").split("\0")
                pieces.add(words[0])
                blank_first.update(words[1:])
            cut.append(words)
        if len(self.known) > REMEMBERED or not self.known:
            self.known = self._whole()
        self._learn(list(pieces.difference(self.known)), list(blank_first.difference(self.known, pieces)))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def counts(self, pieces: list[str]) -> list[int]:
        """The number of tokens of each piece."""
        if not self.known:
            self.known = self._whole()
        self._learn(list(set(pieces).difference(self.known)), [])
        return [len(self.known[piece]) // 4 for piece in pieces]

    def _learn(self, words: list[str], blank_first: list[str]) -> None:
        """Remember the tokens of new words; those that begin with a blank are cut in one search."""
        flat = [piece for word in words for piece in self.split(word)] + self.split("".join(blank_first))
        words += blank_first
        missing = list(set(flat).difference(self.known))
        found = dict(zip(missing, self._merge([piece.encode() for piece in missing]), strict=True))
        ids = [found.get(piece) or self.known[piece] for piece in flat]
        ends = np.cumsum(list(map(len, flat)), dtype=np.int64)
        at = np.searchsorted(ends, np.cumsum([0, *map(len, words)]), "right").tolist()
        joined = [ids[a] if b == a + 1 else b"".join(ids[a:b]) for a, b in zip(at, at[1:], strict=False)]
        self.known.update(zip(words, joined, strict=True))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens; _NONE if it has none or ``right`` is missing (-1)."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at], _NONE)

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Merge pieces of similar length together."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        out = [b""] * len(pieces)
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width).tolist()
            if width > _LONG:
                for row in rows:
                    out[row] = self._merge_one(pieces[row])
                continue
            for ids, row in zip(self._merge_rows([pieces[row] for row in rows], width), rows, strict=True):
                out[row] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """All pieces at once; row i of every array belongs to piece i.

        Column width of ``tokens``, ``after`` and ``before`` stands for "past the end" and is
        also what precedes the first byte, so that no border needs a case of its own.
        """
        n, sizes, across = len(pieces), np.array([len(p) for p in pieces]), width + 1
        filled = np.arange(across) < sizes[:, None]
        tokens = np.full((n, across), -1, np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        tokens[filled] = self.bytes[data]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = after[:, -1] = width
        # Leaves hold rank * width + position, so a minimum is the leftmost of lowest rank.
        tree = np.full((n, 2 * width), _NONE)
        last = np.cumsum(sizes) - 1
        ranks = np.append(self.byte_ranks[data[:-1], data[1:]], _NONE)
        ranks[last] = _NONE
        at = np.nonzero(filled)[1]
        tree[:, width:][filled[:, :-1]] = np.where(ranks < _NONE, ranks * width + at, _NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        # From here on the arrays are flat, and ``row`` and ``root`` are where a piece's own part begins.
        tokens, after, before, tree = tokens.ravel(), after.ravel(), before.ravel(), tree.ravel()
        live = np.flatnonzero(tree[1 :: 2 * width] < _NONE)
        while len(live):
            row, root = live * across, live * 2 * width
            rank, at = np.divmod(tree[root + 1], width)
            gone = after[row + at]
            right, left = after[row + gone], before[row + at]
            tokens[row + at], tokens[row + gone] = rank, -1
            after[row + at], before[row + right] = right, at
            before[row] = width
            new = self._rank(np.concatenate([rank, tokens[row + left]]), np.concatenate([tokens[row + right], rank]))
            none = np.full(len(live), _NONE)
            inner = left < width
            self._set(tree, root, gone, none, width)
            self._set(tree, root, at, new[: len(live)], width)
            self._set(tree, root[inner], left[inner], new[len(live) :][inner], width)
            live = live[tree[root + 1] < _NONE]
        kept = tokens >= 0
        ids, ends = tokens[kept].astype("<u4").tobytes(), 4 * np.cumsum(kept.reshape(n, across).sum(1))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    @staticmethod
    def _set(tree: np.ndarray, root: np.ndarray, leaf: np.ndarray, ranks: np.ndarray, width: int) -> None:
        node = leaf + width
        least = np.where(ranks < _NONE, ranks * width + leaf, _NONE)
        tree[root + node] = least
        while width > 1:
            least = np.minimum(least, tree[root + (node ^ 1)])
            node >>= 1
            tree[root + node] = least
            width >>= 1

    def _merge_one(self, piece: bytes) -> bytes:
        """The same for one long piece, with its tree in a list."""
        n = len(piece)
        width = 1 << (n - 1).bit_length()
        tokens, ranks, none = [self.ranks[bytes([b])] for b in piece], self._ranks_by_pair(), (_NONE, 0)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [none] * (2 * width)
        for i in range(n - 1):
            tree[width + i] = (ranks.get(tokens[i] << 32 | tokens[i + 1], _NONE), i)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1][0] < _NONE:
            rank, at = tree[1]
            gone = after[at]
            right, left = after[gone], before[at]
            tokens[at], tokens[gone], after[at] = rank, -1, right
            new = {gone: _NONE, at: _NONE}
            if right < n:
                before[right] = at
                new[at] = ranks.get(rank << 32 | tokens[right], _NONE)
            if left >= 0:
                new[left] = ranks.get(tokens[left] << 32 | rank, _NONE)
            for leaf, value in new.items():
                node = leaf + width
                tree[node] = (value, leaf)
                while node := node >> 1:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([t for t in tokens if t >= 0], "<u4").tobytes()

    def _ranks_by_pair(self) -> dict[int, int]:
        if not hasattr(self, "by_pair"):
            self.by_pair = dict(zip(self.pairs[:-1].tolist(), self.merged[:-1].tolist(), strict=True))
        return self.by_pair


def _texts(part: Slice) -> list[str]:
    return [part.text(i).decode() for i in range(part.n)]


def encode(docs: DataFrame, ranks: dict[bytes, int], *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``, the text's tokens as little-endian unsigned 32-bit numbers."""
    encoder = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks))
    return per_text(docs, key, text, "ids binary", lambda part: [encoder.value.encode(_texts(part))], _SLICE)


def round_trip(docs: DataFrame, ranks: dict[bytes, int], *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` as from ``encode``, and ``decoded``, the bytes that the ids stand for."""
    encoder = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks))

    def work(part: Slice) -> list:
        ids = encoder.value.encode(_texts(part))
        return [ids, [encoder.value.decode(x) for x in ids]]

    return per_text(docs, key, text, "ids binary, decoded binary", work, _SLICE)
