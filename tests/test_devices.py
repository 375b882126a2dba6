import datetime as dt
import random

from probelens.operators import devices

T0 = dt.datetime(2025, 9, 1, 8, 0)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "src string, datetime timestamp_ntz, fingerprint string")


def _brute_sessions(rows):
    out = []
    by_src = {}
    for src, t, _ in rows:
        if src is not None:
            by_src.setdefault(src, []).append(t)
    for src, ts in by_src.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > dt.timedelta(minutes=10):
                out.append((src, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((src, start, prev, n))
    return sorted(out)


def test_session_gap_of_exactly_ten_minutes_continues(spark):
    rows = [("a", T0, "f"), ("a", T0 + dt.timedelta(minutes=10), "f"),
            ("a", T0 + dt.timedelta(minutes=20, microseconds=1), "f"), (None, T0, "f")]
    got = sorted(tuple(r) for r in devices.device_sessions(_rows(spark, rows)).collect())
    assert got == [("a", T0, T0 + dt.timedelta(minutes=10), 2),
                   ("a", T0 + dt.timedelta(minutes=20, microseconds=1), T0 + dt.timedelta(minutes=20, microseconds=1), 1)]


def test_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    # Made-up sightings of a few senders over one day.
    rows = list({(rnd.choice("abcd"), T0 + dt.timedelta(seconds=rnd.randrange(0, 86400, 7)), "f")
                 for _ in range(600)})
    got = sorted(tuple(r) for r in devices.device_sessions(_rows(spark, rows)).collect())
    assert got == _brute_sessions(rows)


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, f in edges:
        parent[find(("s", s))] = find(("f", f))
    groups = {}
    for s, f in edges:
        groups.setdefault(find(("s", s)), (set(), set()))
        groups[find(("s", s))][0].add(s)
        groups[find(("s", s))][1].add(f)
    out = []
    for srcs, fps in groups.values():
        for s in srcs:
            out.append((s, min(srcs), len(srcs), len(fps)))
    return sorted(out)


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    # Made-up sender/fingerprint pairs forming chains and isolated pairs.
    edges = [(f"s{rnd.randrange(40):02d}", f"f{rnd.randrange(60):02d}") for _ in range(70)]
    edges += [(f"s{i:02d}", f"f{i + 1:02d}") for i in range(60, 90)] + [(f"s{i + 1:02d}", f"f{i + 1:02d}") for i in range(60, 90)]
    rows = [(s, T0, f) for s, f in edges] + [(None, T0, "f00")]
    got = sorted(tuple(r) for r in devices.device_identity_components(_rows(spark, rows)).collect())
    assert got == _brute_components(edges)


def test_top_devices_ties_by_sender(spark):
    rows = [(s, T0 + dt.timedelta(seconds=i), "f") for s, k in [("b", 2), ("a", 2), ("c", 1)] for i in range(k)]
    got = [(r.day_rank, r.src) for r in devices.top_devices(_rows(spark, rows), k=2).orderBy("day_rank").collect()]
    assert got == [(1, "a"), (2, "b")]


def test_components_of_a_long_chain_and_a_busy_sender(spark):
    chain = [(f"c{i:03}", f"f{j}") for i in range(90) for j in (i, i + 1)]
    busy = [("busy", f"own{i}") for i in range(3000)] + [(f"n{i}", "own7") for i in range(300)]
    found = {tuple(r)[1:] for r in devices.device_identity_components(_rows(spark, [(s, T0, f) for s, f in chain + busy])).collect()}
    assert found == {("c000", 90, 91), ("busy", 301, 3000)}
