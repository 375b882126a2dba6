"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training counts with its log frequency in each language. Any other word is
scored by its known n-grams of four characters, or if it has none by those of three, two or
one. The language with the highest sum over all words of the whole text wins.

Texts are judged by themselves, repeated rows alike, and a tie goes to the first language by name.
Null texts and texts without a letter are ``und`` with score 0. Training rows without text or
language are not used. Without any training row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.llm.samples import spread
from probelens.llm.texts import ALPHANUMERIC, Slice, mix, per_text, slices, words

UNKNOWN = "und"
# Texts that the word and n-gram frequencies are learned from, and how often a word must occur.
TRAINING_TEXTS, LEAST_COUNT = 10_000, 2

_LETTER = regex.compile(r"\p{L}")
_SIZES = (4, 3, 2, 1)
# The lower case of each character by itself, where it is one character; no capital letters come after these.
_LOWER_CASE = np.array([ord(low) if len(low := chr(i).lower()) == 1 else i for i in range(0x1F000)], np.uint32)


class Grams:
    """Character n-grams of a slice's words, hashed."""

    def __init__(self, part: Slice, starts: np.ndarray, ends: np.ndarray) -> None:
        points = np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        self.points = np.where(points < len(_LOWER_CASE), _LOWER_CASE[np.minimum(points, len(_LOWER_CASE) - 1)], points).astype(np.uint64)
        at = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
        self.starts, self.ends = at[starts], at[ends]

    def of(self, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For the chosen words: hashes of their n-grams, and which word each comes from."""
        counts = np.maximum(self.ends[chosen] - self.starts[chosen] - size + 1, 0)
        word = np.repeat(np.arange(len(chosen)), counts)
        at = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts) + self.starts[chosen][word]
        packed = np.full(len(at), size, np.uint64)
        for i in range(size):
            packed = (packed << np.uint64(15)) ^ self.points[at + i]
        return mix(packed), word


class LanguageModel:
    """Log frequencies of words and n-grams (rows, by hash) in each language (columns)."""

    def __init__(self, languages: list[str], hashes: np.ndarray, counts: np.ndarray, is_word: np.ndarray) -> None:
        self.languages = languages
        self.tables = []
        for kind in (is_word, ~is_word):
            order = np.argsort(hashes[kind])
            own = counts[kind][order] + 0.1
            self.tables.append((hashes[kind][order], np.log(own / own.sum(0)).astype(np.float32)))

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(table[0], hashes)
        at[at == len(table[0])] = 0
        return at, table[0][at] == hashes if len(table[0]) else np.zeros(len(hashes), bool)

    def predict(self, part: Slice) -> tuple[list[str], np.ndarray]:
        own = words(part, ALPHANUMERIC)
        scores = np.zeros((len(own.hashes), len(self.languages)), np.float32)
        if self.languages and len(own.hashes):
            at, known = self._find(self.tables[0], own.hashes)
            scores[known] = self.tables[0][1][at[known]]
            left = np.flatnonzero(~known)
            grams = Grams(part, own.starts, own.ends)
            for size in _SIZES:
                hashes, word = grams.of(left, size)
                at, known = self._find(self.tables[1], hashes)
                at, word = at[known], word[known]
                counts = np.bincount(word, minlength=len(left))
                sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(self.tables[1][1][at], 0, dtype=np.float64)])
                ends = np.cumsum(counts)
                found = counts > 0
                scores[left[found]] = ((sums[ends] - sums[ends - counts])[found]) / counts[found, None]
                left = left[~found]
        sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, 0, dtype=np.float64)])
        totals = sums[own.bounds[1:]] - sums[own.bounds[:-1]]
        best, score = [UNKNOWN] * part.n, np.zeros(part.n)
        if self.languages:
            odds = np.exp(totals - totals.max(1, keepdims=True))
            odds /= odds.sum(1, keepdims=True)
            for i, language in enumerate(totals.argmax(1).tolist()):
                if _LETTER.search(part.text(i).decode()):
                    best[i], score[i] = self.languages[language], odds[i, language]
        return best, np.clip(score, 0, 1)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and n-grams of each slice with their counts, by language."""
    for batch in batches:
        names = np.array(batch.column(0).to_pylist(), object)
        for part in slices(batch.column(1)):
            own = words(part, ALPHANUMERIC)
            grams, rows = Grams(part, own.starts, own.ends), own.rows()
            everything = np.arange(len(rows))
            for size in (0, *_SIZES):
                hashes, word = grams.of(everything, size) if size else (own.hashes, everything)
                for name in set(names[part.first : part.first + part.n]):
                    mine = names[part.first + rows[word]] == name
                    unique, n = np.unique(hashes[mine], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(n), pa.string()), pa.array(unique.view(np.int64)), pa.array(np.full(len(n), size == 0)), pa.array(n)],
                        ["lang", "hash", "is_word", "n"],
                    )


def train_language_model(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang", most: int = TRAINING_TEXTS
) -> LanguageModel:
    """A model learned from at most ``most`` texts with a known language, spread over ``docs``."""
    labelled = docs.where(docs[text].isNotNull() & docs[lang].isNotNull())
    chosen = spread(labelled.select(F.col(key).alias("chosen")), most)
    texts = labelled.join(F.broadcast(chosen), labelled[key] == chosen["chosen"], "left_semi")
    texts = texts.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    counts = texts.mapInArrow(_counts, "lang string, hash bigint, is_word boolean, n bigint")
    counts = counts.groupBy("is_word", "hash", "lang").agg(F.sum("n").alias("n"))
    by_hash = counts.groupBy("is_word", "hash").agg(F.collect_list("lang").alias("langs"), F.collect_list("n").alias("n"))
    found = by_hash.where(F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b) >= LEAST_COUNT).toArrow()
    langs, sizes = found["langs"].combine_chunks(), found["n"].combine_chunks()
    names = sorted(set(langs.flatten().to_pylist()))
    table = np.zeros((len(found), len(names)))
    rows = np.repeat(np.arange(len(found)), sizes.value_lengths().to_numpy())
    columns = np.searchsorted(names, langs.flatten().to_pylist()) if names else rows
    table[rows, columns] = sizes.flatten().to_numpy()
    return LanguageModel(
        names, found["hash"].to_numpy().view(np.uint64), table, found["is_word"].to_numpy(zero_copy_only=False).astype(bool)
    )


def identify(docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score``, the share of the chosen language in all languages' odds."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return per_text(docs, key, text, "lang_pred string, score double", lambda part: shared.value.predict(part))
