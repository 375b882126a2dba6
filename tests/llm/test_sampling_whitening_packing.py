"""Resampling, whitening and packing against plain Python on small, odd rows. All texts are made up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from probelens.llm import byte_bpe, importance, packing, whitening

SCHEMA = "doc_id long, text string, score string, place int, rank string"
RANDOM = random.Random(7)
WORDS = ["alpha", "Beta", "gämma", "d3lta", "日本", "x" * 70, "the", "of"]
TEXTS = [None, "", "...", "one", " ".join(RANDOM.choice(WORDS) for _ in range(9000)), "a  b\n\n c \x1c d<|endoftext|>", "same text " * 30, "a" + " " * 100_001 + "b"]
TEXTS += [" ".join(RANDOM.choice(WORDS) for _ in range(RANDOM.randrange(60))) for _ in range(200)]
ROWS = [(i, text, "mine", 1, "own") for i, text in enumerate(TEXTS)]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*ROWS, ROWS[6], ROWS[6], (None, TEXTS[6], None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def features(text, width):
    own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(own[i : i + n]) for n in range(1, width + 1) for i in range(len(own) - n + 1)]


@pytest.mark.parametrize("width", [1, 3])
def test_draws_equal_a_full_sort(spark, docs, width):
    target = spark.createDataFrame([("alpha beta", 1), ("The of the", 2), (None, 3)], "text string, item int")
    found = importance.resample(docs, target, width=width, buckets=50, percent=30)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    source = Counter(zlib.crc32(x.encode()) % 50 for _, text in rows for x in features(text, width))
    wanted = Counter(zlib.crc32(x.encode()) % 50 for text in ("alpha beta", "The of the") for x in features(text, width))
    all_source, all_wanted = sum(source.values()), sum(wanted.values())

    def score(key, text):
        own = [zlib.crc32(x.encode()) % 50 for x in features(text, width)]
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (all_source + 50) / ((source[b] + 1) * (all_wanted + 50)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        return len(own), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))

    scored = [(key, *score(key, text), len(features(text, 1))) for key, text in rows]
    able = sorted((x for x in scored if x[4] >= 20), key=lambda x: (-x[3], x[0] is None, x[0]))
    drawn = {i + 1: x[:4] for i, x in enumerate(able[: 30 * len(able) // 100])}
    collected = found.collect()
    assert {r["rank"]: tuple(r)[:4] for r in collected if r["rank"]} == drawn
    assert sorted(map(repr, (tuple(r)[:4] for r in collected))) == sorted(repr(x[:4]) for x in scored)


def test_a_poor_sketch_only_widens_the_bracket(docs, monkeypatch):
    target = docs.limit(3)
    expected = sorted(map(tuple, importance.resample(docs, target).select("score", "rank").collect()), key=repr)
    monkeypatch.setattr(importance, "ACCURACY", 3)
    assert sorted(map(tuple, importance.resample(docs, target).select("score", "rank").collect()), key=repr) == expected


def test_resampling_without_documents_or_target(docs):
    assert importance.resample(docs.limit(0), docs).count() == 0
    able = sum(len(features(r.text, 1)) >= 20 for r in docs.collect())
    assert importance.resample(docs, docs.limit(0)).where("rank is not null").count() == able // 10
    assert importance.resample(docs.where("doc_id < 4"), docs).where("rank is not null").count() == 0


def test_whitened_vectors_have_unit_covariance(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(0, 1, (300, 5)) @ random.normal(0, 1, (5, 5))).tolist()
    odd = [None, [], [1.0, 2.0], [None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] + [0.0] * 4, [1e300] + [0.0] * 4]
    rows = [(i, v, i) for i, v in enumerate([*vectors, vectors[0], vectors[0], *odd])] + [(None, vectors[1], 0)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int"), most=4).collect()
    grid = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    distinct = sorted(set(map(tuple, grid)))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    assert len(found) == 4 * 303 and {r.n for r in found} == {n}
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(grid)}
    assert all(r.deviation == deviation[{300: 0, 301: 0, None: 1}.get(r.vec_id, r.vec_id)] for r in found)
    white = {(r.vec_id, r.component): r.whitened for r in found}
    first = {tuple(v): i for i, v in enumerate(grid)}
    table = np.array([[white[i, c] for c in range(1, 5)] for i in first.values()])
    assert np.allclose(table.T @ table / n, np.eye(4)) and np.allclose(table.mean(0), 0)
    values = np.linalg.eigvalsh(np.cov(np.array(distinct, float).T, bias=True))[::-1]
    assert np.allclose([next(r.explained for r in found if r.component == c) for c in range(1, 5)], values[:4] / values.sum())
    assert max(r.identity_error for r in found) < 1e-9


def test_whitening_stays_exact_beyond_64_bits(spark):
    rows = [(i, [i * 1e9, (i % 3) * 1e9, 1.0]) for i in range(40)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    grid = [[math.floor(64 * c) + 1_000_000 for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*grid)]
    assert {(r.vec_id, int(r.deviation)) for r in found} == {
        (i, sum((40 * c - s) ** 2 for c, s in zip(v, sums))) for i, v in enumerate(grid)
    }
    assert {r.component for r in found} == {1, 2}


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [0.5, 0.5]) for i in range(3)], "vec_id long, embedding array<float>")
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0


def filled(runs):
    """Each sequence's stretches, after checking that the runs take the pieces of a length in order."""
    taken, places = Counter(), {}
    for run in runs:
        assert run.first == taken[run.length]
        taken[run.length] += run.count
        for i in range(run.count):
            places.setdefault(run.sequence + i // run.each, []).append((run.offset + i % run.each * run.length, run.length))
    return taken, places


def test_plans_place_every_piece_without_gaps():
    for _ in range(300):
        capacity = RANDOM.choice([7, 20, 64])
        lengths = Counter(RANDOM.randint(1, capacity) for _ in range(RANDOM.randrange(80)))
        taken, places = filled(packing.plan([lengths[x] for x in range(capacity + 1)]))
        assert taken == lengths
        for stretches in places.values():
            at = 0
            for offset, length in sorted(stretches):
                assert offset == at
                at += length
            assert at <= capacity


def test_configurations_beat_the_longest_first_rule():
    counts = [0] * 101
    counts[46] = counts[32] = counts[21] = 30_000  # 46 + 32 + 21 fill a sequence; longest first pairs 46 with 46
    assert len(filled(packing.plan(counts))[1]) <= 30_300


def test_pieces_hold_all_tokens_of_their_documents(docs, ranks):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(docs, ranks, capacity=256).cache()
    found = pieces.where("doc_id != 6").collect()
    joined = {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        before = joined.get(r.doc_id, b"")
        assert r.start == len(before) // 4 and r.length == len(r.ids) // 4 and (r.piece == 0 or r.length == 256)
        joined[r.doc_id] = before + r.ids
    for i, text in enumerate(TEXTS):
        if i != 6:
            assert np.frombuffer(joined[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert pieces.where("doc_id = 6").count() == 3 and pieces.where("doc_id is null").count() == 1
    places = {r.sequence: r.ids for r in packing.sequences(pieces).collect()}
    assert max(map(len, places.values())) <= 4 * 256
    assert sum(map(len, places.values())) == sum(len(r.ids) for r in pieces.collect())
    assert all(places[r.sequence][4 * r.offset : 4 * (r.offset + r.length)] == r.ids for r in pieces.collect())
    assert packing.pack(docs.limit(0), ranks).count() == 0
