"""Near-duplicate groups by min-max hashing, with every link confirmed on whole shingle sets.

A document's set is its distinct shingles of ``width`` words. Documents with equal sets are
first folded into one. Under each hash permutation both the minimum and the maximum of a set
are kept, so half as many permutations fill a signature. Sets that agree in all values of one
band are candidates; each joins the smallest of its band, which needs one row per document and
band, never one per pair. The candidates connected in this way form a group, and inside a
group the sets themselves are compared in bounded blocks, which return only the links of a
spanning tree. A group of one block is then done. In a larger one, documents also meet
candidates of other blocks, but only those that no link has joined with them so far. So large
groups of edited copies cost no pair rows and lose no link, and candidates that merely form
long chains do not all meet each other.

Null and empty texts have no set and are linked with nothing, as are documents without a key.
Rows that repeat a key are judged each by their own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.llm.components import components
from probelens.llm.texts import Slice, mix, per_text, windows, words
from probelens.session import maybe_broadcast, work_path

# Values in a band, and bands. With 5 and 32, a pair at similarity 0.8 shares no band with
# probability (1 - 0.8**5)**32, about 3 in a million.
ROWS, BANDS = 5, 32

_RANDOM = np.random.default_rng(77)
_FACTORS = (_RANDOM.integers(0, 2**31, ROWS * BANDS // 2, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_TERMS = _RANDOM.integers(0, 2**32, ROWS * BANDS // 2, dtype=np.uint32)
_CHUNK = 1 << 14
# Documents and shingles of a group that one task compares with as many others.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 1_000_000


def shingle_sets(part: Slice, width: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; shorter texts are one shingle."""
    own = words(part)
    all_windows = windows(own.hashes, width)
    sets = []
    for a, b in zip(own.bounds.tolist(), own.bounds[1:].tolist(), strict=False):
        if b - a >= width:
            sets.append(np.unique(all_windows[a : b - width + 1]))
        else:
            sets.append(windows(own.hashes[a:b], b - a) if b > a else all_windows[:0])
    return sets


def bands(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the set's signature."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(len(_FACTORS), 2**32 - 1, np.uint32), np.zeros(len(_FACTORS), np.uint32)
    for i in range(0, len(x), _CHUNK):
        hashed = x[None, i : i + _CHUNK] * _FACTORS[:, None] + _TERMS[:, None]
        low, high = np.minimum(low, hashed.min(1)), np.maximum(high, hashed.max(1))
    values = np.concatenate([low, high]).astype(np.uint64).reshape(ROWS, BANDS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in values:
        keys = mix(keys ^ row) + row
    return keys


def _signatures(part: Slice, width: int) -> list:
    sets = shingle_sets(part, width)
    sums = [(int(x.sum(dtype=np.uint64)), int(mix(x).sum(dtype=np.uint64))) for x in sets]
    keys = [bands(x).astype(np.int64) if len(x) else None for x in sets]
    return [list(map(len, sets)), [f"{a:016x}{b:016x}" if a or b else None for a, b in sums], keys]


def linked(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first set that it is linked with, directly or over others.

    Sets are linked if ``100 * intersection >= percent * union``.
    """
    sizes = np.array([len(x) for x in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    rows, starts = np.repeat(np.arange(len(sets)), sizes), np.cumsum(sizes) - sizes
    # Only a set that shares enough of its shingles with any other can have a link.
    able, n_able = np.ones(len(sets), bool), -1
    while n_able != able.sum():
        n_able = able.sum()
        common = np.bincount(codes[able[rows]], minlength=codes.max() + 1)
        able &= 100 * np.add.reduceat(common[codes] > 1, starts, dtype=np.int64) >= percent * sizes
    first = np.arange(len(sets))
    if n_able < 2:
        return first.tolist()
    at = np.flatnonzero(able)
    codes, sizes = codes[able[rows]], sizes[able]
    starts = np.cumsum(sizes) - sizes
    # Begin with the set most like the others. What it gathers is met by all sets that remain.
    order = np.argsort(-np.add.reduceat(common[codes], starts) / sizes, kind="stable")
    marked, hub = np.zeros(len(common), bool), order[0]
    for i in order.tolist():
        if i != hub and first[at[i]] == first[at[hub]]:
            continue
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[own] = False
        together = np.unique(first[at[100 * shared >= percent * (sizes + sizes[i] - shared)]])
        if len(together) > 1:
            first[np.isin(first, together)] = together[0]
    return first.tolist()


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links inside each block; its rows follow one another, ordered by document."""
    block, docs, sets = None, [], []

    def links() -> pa.RecordBatch:
        first = linked(sets, percent) if len(sets) > 1 else []
        pairs = [(docs[i], docs[j]) for i, j in enumerate(first) if i != j]
        return pa.RecordBatch.from_pydict({"a": [a for a, _ in pairs], "b": [b for _, b in pairs]}, links_schema)

    links_schema = None
    for batch in batches:
        links_schema = links_schema or pa.schema([("a", batch.column(1).type), ("b", batch.column(1).type)])
        for own, doc, shingles in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if own != block:
                if len(sets) > 1:
                    yield links()
                block, docs, sets = own, [], []
            docs.append(doc)
            sets.append(np.frombuffer(shingles, np.uint64))
    if len(sets) > 1:
        yield links()


def _compared(docs: DataFrame, routes: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between documents that meet in a block.

    ``routes`` names the blocks of each ``node``: its ``component``, and pairs of numbers in ``blocks``.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(docs[key].alias("node"), docs[text].alias("text")).join(maybe_broadcast(routes.checkpoint()), "node")
    sets = per_text(
        texts.select(F.struct("component", "blocks", "node").alias("own"), "text"), "own", "text", "shingles binary",
        lambda part: [[x.tobytes() or None for x in shingle_sets(part, width)]],
    ).where("shingles is not null")
    blocks = sets.select("own.component", "own.node", "shingles", F.explode("own.blocks").alias("at"))
    blocks = blocks.select(F.struct("component", "at").alias("block"), "node", "shingles")
    return blocks.repartition("block").sortWithinPartitions("block", "node").mapInArrow(
        lambda batches: _links(batches, percent), f"a {kind}, b {kind}"
    )


def _still_apart(members: DataFrame, folded: DataFrame, found: DataFrame) -> DataFrame:
    """Routes to the other blocks in which a document has candidates that it is not joined with yet."""
    joined = found.select("node", F.col("component").alias("joined"))
    large = members.where("blocks > 1").join(joined, "node", "left")
    large = large.select("node", "component", "own", F.coalesce("joined", "node").alias("joined"))
    split = large.groupBy("component").agg(F.min("joined").alias("low"), F.max("joined").alias("high")).where("low != high")
    large = large.join(split.select("component"), "component", "left_semi")
    placed = folded.select(F.col("chosen").alias("node"), "bands").join(large, "node")
    placed = placed.select("node", "component", "own", "joined", F.explode("bands").alias("band"))
    held = placed.groupBy("band", F.col("own").alias("other")).agg(F.min("joined").alias("low"), F.max("joined").alias("high"))
    mixed = held.groupBy("band").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low != high")
    held = held.join(mixed.select("band"), "band", "left_semi")
    meets = placed.join(held, "band").where("own != other and (low != joined or high != joined)")
    block = F.struct(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return meets.groupBy("node", "component").agg(F.collect_set(block).alias("blocks"))


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component``, the smallest key linked with the document.

    Documents are linked if ``100 * intersection >= percent * union`` of their shingle sets,
    and belong together if links connect them. ``component`` is the own key where none does.
    """
    spark = docs.sparkSession
    path = work_path(spark, "near_duplicates")
    per_text(
        docs, key, text, "n_shingles bigint, same string, bands array<bigint>", lambda part: _signatures(part, width)
    ).withColumnRenamed(key, "doc").write.parquet(path)
    signed = spark.read.parquet(path)

    usable = signed.where("doc is not null and same is not null")
    folded = usable.groupBy("same").agg(F.min("doc").alias("chosen"), F.first("bands").alias("bands"))
    banded = folded.select("chosen", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("chosen").alias("least"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(least, "band").where("chosen != least").select("chosen", "least")
    groups = components(candidates).checkpoint()

    sizes = groups.join(usable.groupBy(F.col("doc").alias("node")).agg(F.max("n_shingles").alias("n")), "node")
    sizes = sizes.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = groups.join(sizes, "component").withColumn("own", own).checkpoint()
    # The first document of a group visits all blocks, so that its copies are joined at once.
    visited = F.when(F.col("node") == F.col("component"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    visited = F.transform(visited, lambda block: F.struct(block.alias("i"), block.alias("j")))
    routes = members.select("node", "component", visited.alias("blocks"))
    found = components(_compared(docs, routes, key, text, width, percent))
    if not members.where("blocks > 1").isEmpty():
        links = _compared(docs, _still_apart(members, folded, found), key, text, width, percent)
        found = components(found.union(links))
    found = found.select(F.col("node").alias("chosen"), "component")

    least = folded.select("same", "chosen").join(found, "chosen", "left")
    return signed.join(least, "same", "left").select(
        F.col("doc").alias(key), "n_shingles", F.coalesce("component", "chosen", "doc").alias("component")
    )


def drop_near_duplicates(docs: DataFrame, *, text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group, the first, with all its columns.

    Rows are told apart by their place, not by a key, so keys may be null or repeat: of repeated
    rows one stays, and different texts with the same key both do.
    """
    path = work_path(docs.sparkSession, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    texts = numbered.select("row", F.col("doc").getField(text).alias("text"))
    found = near_duplicates(texts, key="row", text="text", width=width, percent=percent)
    dropped = found.where(F.col("row") != F.col("component")).select("row")
    return numbered.join(maybe_broadcast(dropped.checkpoint()), "row", "left_anti").select("doc.*")
