"""Language-model scores of whole texts, with a word-frequency score beside them.

Texts are read as words between white space, with A-Z lower-cased, and one end. The model sees
the words' byte-level BPE subwords: a causal self-attention model predicts the class of the next
subword in overlapping windows, and corpus counts give the subword's share of its class. Subwords
and words are counted over all training texts. The attention weights start from windows drawn from
all of them; then each partition goes on through all its windows, and the results are averaged.

The word-frequency score needs the count of every word. The most frequent words are broadcast,
a fixed number of them; the others are joined by hash. Null and empty texts are just an end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelens.llm.attention import CLASSES, SHIFT, WINDOW, CausalAttention, text_windows
from probelens.llm.byte_bpe import PATTERN
from probelens.llm.texts import Slice, per_text, slices, words
from probelens.session import work_path

# Words that are broadcast with their counts, windows that the attention weights start from,
# and how many subwords have a class of their own.
FREQUENT_WORDS, FIRST_WINDOWS, SINGLE = 1 << 18, 1 << 16, CLASSES - 32

_END = np.uint64(1)
_HELD = 2_000_000
_SUMS = 16  # tasks that add up the partitions' weights


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes and their counts, summed up over many slices before they are passed on."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def rows() -> pa.RecordBatch:
        hashes, at = np.unique(np.concatenate([h for h, _ in held]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([n for _, n in held]), len(hashes)).astype(np.int64)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["word", "n"])

    for batch in batches:
        for part in slices(batch.column(0)):
            held += [np.unique(words(part).hashes, return_counts=True), (np.array([_END]), np.array([part.n]))]
            if sum(len(n) for _, n in held) > _HELD:
                yield rows()
    if held:
        yield rows()


def _subwords(part: Slice, encoder: tiktoken.Encoding) -> list[np.ndarray]:
    """Subwords of each text, from 1; 0 is the end."""
    texts = [b" ".join([b"", *part.text(i).lower().split()]).decode() for i in range(part.n)]
    return [np.array(encoder.encode_ordinary(text), np.uint32) + np.uint32(1) for text in texts]


class Classes:
    """Classes of subwords and the log share of each subword in its class."""

    def __init__(self, counts: np.ndarray, begins_word: np.ndarray) -> None:
        counts = counts + 1.0
        order = np.argsort(-counts, kind="stable")
        # Groups are of neighbouring classes, so those that begin words come before the others.
        single = order[:SINGLE][np.argsort(~begins_word[order[:SINGLE]], kind="stable")]
        self.of = np.zeros(len(counts), np.int64)
        self.of[single] = np.arange(len(single))
        rest = order[SINGLE:]
        mass = np.cumsum(counts[rest])
        if len(rest):
            self.of[rest] = SINGLE + ((mass - counts[rest]) / mass[-1] * (CLASSES - SINGLE)).astype(np.int64)
        self.log_share = np.log(counts / np.bincount(self.of, counts, CLASSES)[self.of])


def _joined(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each between two ends, and where each begins."""
    end = np.zeros(1, np.int64)
    return np.concatenate([x for row in rows for x in (end, row, end)]), np.cumsum([0, *[len(row) + 2 for row in rows]])


def score_texts(
    docs: DataFrame, ranks: dict[bytes, int], training: Column, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document; counts and weights come from the documents for which ``training`` holds.

    Columns: ``key``; ``n_tokens``, words and the end; ``n_known``, those that occur in training;
    ``train_tokens``; ``base_score``, the sum of log10((count + 1) / (tokens + distinct + 1));
    ``score``, the model's log10 probability of the text.
    """
    spark = docs.sparkSession
    context, path = spark.sparkContext, work_path(spark, "language_model")
    own = docs.select(docs[key].alias("own"), docs[text].cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = own.where("training").select("text").mapInArrow(_word_counts, "word bigint, n bigint")
    counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0").write.parquet(f"{path}/words")
    known = spark.read.parquet(f"{path}/words")
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = known.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(top["word"].to_numpy().view(np.uint64))
    frequent = context.broadcast((top["word"].to_numpy().view(np.uint64)[order], top["n"].to_numpy()[order]))
    encoder = context.broadcast(tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))

    def prepare(part: Slice) -> list:
        hashes, n = frequent.value
        found = words(part)
        at = np.minimum(np.searchsorted(hashes, found.hashes), max(0, len(hashes) - 1))
        common = hashes[at] == found.hashes if len(hashes) else np.zeros(len(at), bool)
        logs = np.concatenate([[0.0], np.cumsum(np.where(common, np.log10(n[at] + 1.0), 0.0) if len(hashes) else np.zeros(len(at)))])
        seen = np.concatenate([[0], np.cumsum(common)])
        a, b = found.bounds[:-1], found.bounds[1:]
        rare = [found.hashes[i:j][~common[i:j]].view(np.int64) for i, j in zip(a.tolist(), b.tolist(), strict=True)]
        subwords = [x.astype("<u4").tobytes() for x in _subwords(part, encoder.value)]
        return [b - a + 1, seen[b] - seen[a], logs[b] - logs[a], rare, subwords]

    rows = own.select(F.struct(F.monotonically_increasing_id().alias("row"), "own", "training").alias("own"), "text")
    schema = "n_tokens bigint, n_common bigint, logs double, rare array<bigint>, subwords binary"
    per_text(rows, "own", "text", schema, prepare).select("own.*", *[c.split()[0] for c in schema.split(", ")]).write.parquet(
        f"{path}/texts"
    )
    texts = spark.read.parquet(f"{path}/texts")

    model = context.broadcast(_fit(texts, ranks))
    scored = texts.select("row", "own", "n_tokens", "n_common", "logs", "subwords").mapInArrow(
        lambda batches: _score(batches, *model.value),
        f"row bigint, own {docs.schema[key].dataType.simpleString()}, n_tokens bigint, n_common bigint, logs double, score double",
    )
    rare = texts.select("row", F.explode("rare").alias("word")).join(known, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"))
    end = known.where(F.col("word") == int(_END)).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + float(np.log10(end + 1))
    return scored.join(rare, "row", "left").select(
        F.col("own").alias(key),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(end > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        "score",
    )


def _fit(texts: DataFrame, ranks: dict[bytes, int]) -> tuple[Classes, CausalAttention]:
    """Subword shares and attention weights from all training texts."""
    size = max(ranks.values()) + 2
    begins_word = np.zeros(size, bool)
    begins_word[[0, *[rank + 1 for token, rank in ranks.items() if token.startswith(b" ")]]] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(ids, "<u4"), minlength=size)
            total[0] += len(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["subword", "n"])

    training = texts.where("training")
    found = training.select("subwords").mapInArrow(count, "subword bigint, n bigint").groupBy("subword").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size)
    counts[found["subword"].to_numpy()] = found["n"].to_numpy()
    classes = Classes(counts, begins_word)
    model = CausalAttention()
    if not counts.any():
        return classes, model
    # A text has at most one window more than its subwords fill.
    share = FIRST_WINDOWS / (counts.sum() / SHIFT + counts[0])
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([6, TaskContext.get().partitionId()])
        for windows in _windows(batches, shared.value, lambda n: random.random(n) < share):
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in windows], ["inputs", "targets", "counted"])

    drawn = training.select("subwords").mapInArrow(draw, "inputs binary, targets binary, counted binary").toArrow()
    kinds = {"inputs": np.uint16, "targets": np.uint16, "counted": bool}
    model.start(*[np.frombuffer(b"".join(drawn[name].to_pylist()), kind).reshape(-1, WINDOW) for name, kind in kinds.items()])
    return classes, _learned(training, classes, model)


def _windows(
    batches: Iterator[pa.RecordBatch], classes: Classes, drawn: Callable[[int], np.ndarray] | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows of whole texts, given by their subwords: inputs, targets and which positions count."""
    of = classes.of.astype(np.uint16)
    for batch in batches:
        for first in range(0, len(batch), 64):
            subwords, bounds = _joined([np.frombuffer(ids, "<u4") for ids in batch.column(0).slice(first, 64).to_pylist()])
            yield text_windows(of[subwords], bounds, drawn)[:3]


def _learned(training: DataFrame, classes: Classes, model: CausalAttention) -> CausalAttention:
    """The model after one pass over all training texts, the mean of what the partitions learned."""
    shared = training.sparkSession.sparkContext.broadcast((classes, model))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = deepcopy(shared.value[1])
        if n := own.learn(_windows(batches, shared.value[0])):
            yield row(n * np.concatenate([x.ravel() for x in own.weights.values()], dtype=np.float64), n)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n = 0.0, 0
        for batch in batches:
            for own, count in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                weights, n = weights + np.frombuffer(own), n + count
        if n:
            yield row(weights, n)

    def row(weights: np.ndarray, n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([n])], ["weights", "n"])

    schema = "weights binary, n bigint"
    found = training.select("subwords").mapInArrow(learn, schema).repartition(_SUMS).mapInArrow(add, schema).toArrow()
    mean = sum(np.frombuffer(x) for x in found["weights"].to_pylist()) / sum(found["n"].to_pylist())
    ends = np.cumsum([x.size for x in model.weights.values()])
    parts = zip(model.weights.items(), np.split(mean, ends[:-1]), strict=True)
    model.weights = {name: part.reshape(x.shape).astype(np.float32) for (name, x), part in parts}
    return model


def _score(batches: Iterator[pa.RecordBatch], classes: Classes, model: CausalAttention) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 64):
            part = batch.slice(first, 64)
            subwords, bounds = _joined([np.frombuffer(ids, "<u4") for ids in part.column(5).to_pylist()])
            inputs, targets, counted, text = text_windows(classes.of[subwords], bounds)
            found = model.log_probabilities(inputs, targets, counted)
            shares = np.concatenate([[0.0], np.cumsum(classes.log_share[subwords])])
            score = np.bincount(text, found, len(part)) + shares[bounds[1:]] - shares[bounds[:-1] + 1]
            yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(score / np.log(10))], [*part.schema.names[:5], "score"])
