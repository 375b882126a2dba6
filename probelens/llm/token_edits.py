"""Token counts of edited texts: only what an edit touches is encoded again.

Each document keeps its pieces (the parts that byte-level BPE encodes one by one) as leaves of a
tree with the sums of their characters and tokens. An edit finds its pieces by walking down the
character sums, cuts the touched stretch anew together with its neighbours, encodes only that,
and updates the sums above it. The count after any number of edits is the sum at the root.

Null and empty texts have no tokens. Edits outside the text are cut to its length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from probelens.llm.byte_bpe import BytePairEncoder
from probelens.llm.texts import Slice, per_text


class CountedText:
    """A text whose token count stays known while it is edited.

    A leaf holds the pieces of one stretch of text. An edit replaces what the touched leaves hold
    by the new pieces, in the first of them, so the tree never has to be built again.
    """

    def __init__(self, text: str, encoder: BytePairEncoder) -> None:
        self.encoder, self.encoded = encoder, 0
        pieces = encoder.split(text)
        self.leaves = [[piece] for piece in pieces]
        self.width = 1 << max(0, len(pieces) - 1).bit_length()
        self.chars, self.tokens = (np.zeros(2 * self.width, np.int64) for _ in range(2))
        self.chars[self.width : self.width + len(pieces)] = list(map(len, pieces))
        self.tokens[self.width : self.width + len(pieces)] = encoder.counts(pieces)
        self.leaves += [[] for _ in range(self.width - len(pieces))]
        level = self.width
        while level > 1:
            for sums in (self.chars, self.tokens):
                sums[level // 2 : level] = sums[level : 2 * level].reshape(-1, 2).sum(1)
            level //= 2

    @property
    def n_tokens(self) -> int:
        return int(self.tokens[1])

    def text(self) -> str:
        return "".join(piece for leaf in self.leaves for piece in leaf)

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and where in the text the leaf begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - self.width, start

    def _beside(self, leaf: int, step: int) -> tuple[int, list[str]]:
        """The leaves before (-1) or after (1) one, up to the first with visible text, and their pieces."""
        pieces: list[str] = []
        while not any(map(str.strip, pieces)) and (further := self._filled(leaf, step)) is not None:
            leaf = further
            pieces = self.leaves[leaf] + pieces if step < 0 else pieces + self.leaves[leaf]
        return leaf, pieces

    def _filled(self, leaf: int, step: int) -> int | None:
        """The nearest leaf before (-1) or after (1) one that holds any text, found by the character sums."""
        node = leaf + self.width
        while node > 1:
            if (node & 1) == (step < 0) and self.chars[node + step]:
                node += step
                while node < self.width:
                    node = 2 * node + (step < 0)
                    node ^= not self.chars[node]
                return node - self.width
            node >>= 1
        return None

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` up to ``end``."""
        size = int(self.chars[1])
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        first, begin = self._leaf(min(start, max(size - 1, 0)))
        last = self._leaf(max(start, end - 1))[0] if end > start and size else first
        stretch, leaf = list(self.leaves[first]), first
        while leaf < last:
            leaf = self._filled(leaf, 1)
            stretch += self.leaves[leaf]
        held = "".join(stretch)
        held = held[: start - begin] + new + held[end - begin :]
        self._cut_again(first, last, held)

    def _cut_again(self, first: int, last: int, held: str) -> None:
        """Cut a stretch anew, reaching further out until the pieces at its ends stay as they were.

        White space is cut by what follows it and a piece can take in what comes next, so a border
        is safe once the neighbouring visible text comes out of the new cut unchanged.
        """
        left, right = first, last
        while True:
            (more_left, lead), (more_right, tail) = self._beside(left, -1), self._beside(right, 1)
            pieces = self.encoder.split("".join([*lead, held, *tail]))
            keeps_left = pieces[: len(lead)] == lead
            keeps_right = not tail or pieces[len(pieces) - len(tail) :] == tail
            if keeps_left and keeps_right:
                break
            if not keeps_left:
                left, held = more_left, "".join(lead) + held
            if not keeps_right:
                right, held = more_right, held + "".join(tail)
        pieces = pieces[len(lead) : len(pieces) - len(tail)]
        self.encoded += len(pieces)
        self._set(left, pieces)
        while (leaf := self._filled(left, 1)) is not None and leaf <= right:
            self._set(leaf, [])

    def _set(self, leaf: int, pieces: list[str]) -> None:
        self.leaves[leaf] = pieces
        node = leaf + self.width
        chars = sum(map(len, pieces)) - self.chars[node]
        tokens = sum(self.encoder.counts(pieces)) - self.tokens[node]
        while node:
            self.chars[node] += chars
            self.tokens[node] += tokens
            node >>= 1


def repeated_lines(text: str) -> list[tuple[int, int, str]]:
    """Edits that drop each line with visible text that equals an earlier line, last one first."""
    seen, edits, at = set(), [], 0
    for line in text.split("\n"):
        if line.strip() and line in seen:
            edits.append((max(0, at - 1), at + len(line), ""))
        seen.add(line)
        at += len(line) + 1
    return edits[::-1]


def count_after_edits(
    docs: DataFrame, ranks: dict[bytes, int], edits: Callable[[str], list[tuple[int, int, str]]] = repeated_lines, *,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``key``, ``n_tokens``, ``n_edits``, ``n_tokens_after`` and ``n_pieces_encoded`` for the edits.

    ``edits`` gives the changes to a text in the order to apply them: start, end and new text.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(ranks))

    def work(part: Slice) -> list:
        texts, rows = [part.text(i).decode() for i in range(part.n)], []
        totals = [len(ids) // 4 for ids in encoder.value.encode(texts)]
        for own, n_tokens in zip(texts, totals, strict=True):
            changes = edits(own)
            if not changes:
                rows.append((n_tokens, 0, n_tokens, 0))
                continue
            counted = CountedText(own, encoder.value)
            for change in changes:
                counted.replace(*change)
            rows.append((n_tokens, len(changes), counted.n_tokens, counted.encoded))
        return [list(column) for column in zip(*rows, strict=True)]

    schema = "n_tokens bigint, n_edits bigint, n_tokens_after bigint, n_pieces_encoded bigint"
    return per_text(docs, key, text, schema, work, 4 << 20)
