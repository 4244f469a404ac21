"""Collocations, source mixing and vector clusters on small made-up rows, against plain
Python versions of what they compute."""

import collections
import hashlib
import math
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from tablerules.llm import clusters, common, mixing, phrases

LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, lang string, source string"


def extra(df):
    """Columns of other meaning whose names the jobs use themselves."""
    return df.selectExpr("*", "1 as n", "'x' as size", "2 as block", "3 as a", "4 as place", "5 as cluster",
                         "'y' as target", "6 as vector")


def texts(seed, n):
    draw = random.Random(seed)
    words = ["The", "the", "new", "York", "é", "x's", "a", "of", "b c", "of", "of"]
    out = []
    for i in range(n):
        parts = [draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", " ;"])
                 for _ in range(draw.randrange(60))]
        out.append((i, "".join(parts), draw.choice(["en", "en", "de", None, "und"]), draw.choice("abcdé")))
    return out + [(n, None, "en", "a"), (n + 1, "", None, None), (n + 1, "", None, None),
                  (None, "no id", "fr", None), (n + 2, "new york " * 30_000, "de", "f")]


def expected_collocations(rows, top, least=10):
    times, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            times[lang or "und"].update(" ".join(words[i:i + k]) for k in (1, 2, 3)
                                        for i in range(len(words) - k + 1))
    out = set()
    for lang, f in times.items():
        found = {p: a for p, a in f.items() if " " in p and a >= least}
        covered = {p for q, a in found.items() for p in found
                   if p != q and f" {p} " in f" {q} " and 100 * a >= 50 * found[p]}
        ranked = []
        for p in found.keys() - covered:
            words, a = p.split(" "), f[p]
            parts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            ranked.append((-score, -a, p.encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("block", [phrases.BLOCK_BYTES, 300])
def test_collocations(spark, monkeypatch, block):
    rows = texts(1, 300)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    monkeypatch.setattr(phrases, "PARTITION", 5000)
    found = phrases.collocations(extra(spark.createDataFrame(rows, DOCS)), top=40).collect()
    assert len(found) > 60 and set(map(tuple, found)) == expected_collocations(rows, 40)


def test_a_block_is_hashed_in_little_memory():
    draw = random.Random(6)
    text = b" ".join(b"%d" % min(draw.paretovariate(0.3), 10**6) for _ in range(300_000))
    block = pa.table({"block": [1], "lang": ["en"], "text": pa.array([text], pa.binary())})
    tracemalloc.start()
    try:
        sent = phrases._fingerprints(3)(block)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(sum(memoryview(t).cast("I")) for t in sent.column("times").to_pylist()) == 3 * 300_000 - 3
    assert peak < 34 * len(text)


def test_summary_keeps_every_frequent_phrase():
    draw = random.Random(4)
    seen = [min(int(draw.paretovariate(0.2)), 4_000_000_000) for _ in range(60_000)]
    summary = phrases.Summary(len(seen) // 10 + 1)
    for i in range(0, len(seen), 3000):
        marks, times = zip(*sorted(collections.Counter(seen[i:i + 3000]).items()))
        summary.merge(phrases.np.array(marks, "u4"), phrases.np.array(times))
        assert len(summary.marks) <= summary.capacity
    assert summary.lost > 0
    assert {m for m, n in collections.Counter(seen).items() if n >= 10} <= set(summary.frequent(10).tolist())


def expected_targets(sizes):
    """Shares by weight; the excess over twice a source's size goes to the others in turns."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, total = {}, 1.5 * sum(sizes.values())
    while True:
        free = sum(w for s, w in weight.items() if s not in full)
        share = {s: w * (total - sum(full.values())) / free for s, w in weight.items() if s not in full}
        above = {s: 2 * sizes[s] for s, t in share.items() if t > 2 * sizes[s]}
        if not above:
            return share | full
        full |= above


def test_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_ROWS", 20)
    rows = texts(2, 400)
    docs = extra(spark.createDataFrame(rows, DOCS))
    found = mixing.mix(docs).collect()
    words = collections.Counter({s: 0 for *_, s in rows})
    for _, text, _, source in rows:
        words[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = expected_targets(words)
    assert collections.Counter((r.doc_id, r.size) for r in found) == collections.Counter(
        (i, len((t or "").encode().split())) for i, t, *_ in rows)
    taken = collections.Counter()
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source_size, round(r.target, 6)] += r.taken
    assert set(taken) == {(words[s], round(t, 6)) for s, t in want.items()}
    assert all(abs(n - t) <= mixing.BLOCK for (_, t), n in taken.items())
    again = mixing.mix(docs.repartition(7)).collect()
    assert collections.Counter(map(tuple, again)) == collections.Counter(map(tuple, found))


def test_apportionment_gives_each_seat_to_the_highest_quotient(spark):
    draw = random.Random(3)
    for votes in ([1000, 1, 1, 1, 1, 1, 1], [draw.randrange(1, 500) for _ in range(30)], [0, 0], [5, 5, 5, 0]):
        for seats in (0, 1, 4, 57):
            table = spark.createDataFrame([("g", i, float(v), seats) for i, v in enumerate(votes)],
                                          "g string, i int, votes double, seats int")
            quota = {r.i: r.quota for r in mixing.apportion(table, ["g"], "votes", "seats", "i").collect()}
            won = collections.Counter()
            for _ in range(seats if any(votes) else 0):
                won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
            assert quota == {i: won[i] for i in range(len(votes))}


def test_clusters(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(i % 7, 0.3) for _ in range(64)]) for i in range(300)]
    rows += [(5, rows[5][1]), (900, [1e5] + [0.0] * 63), (901, [-0.001] * 64)]
    odd = [(902, None), (903, []), (904, [1.0] * 63), (905, [None] + [1.0] * 63), (906, [math.nan] * 64),
           (907, [math.inf] + [0.0] * 63)]
    table = extra(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = {tuple(r) for r in clusters.cluster(table, clusters=9, rounds=3).collect()}

    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    first = sorted(whole, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in first[:9]]
    for turn in range(4):
        groups, placed = collections.defaultdict(list), []
        for i, v in whole:
            distance, c = min((sum((a - b) ** 2 for a, b in zip(v, w)), c) for c, w in enumerate(centres))
            groups[c].append(v)
            placed.append((i, c, distance))
        if turn < 3:
            centres = [[sum(x) // len(x) for x in zip(*groups[c])] if groups[c] else w
                       for c, w in enumerate(centres)]
    inertia = collections.Counter()
    for _, c, d in placed:
        inertia[c] += d
    assert found == {(i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(
        ",".join(map(str, centres[c])).encode()).hexdigest()) for i, c, d in placed}


def test_products_are_exact_beyond_doubles():
    big = clusters.np.array([[1 << 27, 1], [-(1 << 27), 3]])
    assert clusters.product(big, clusters.np.array([(1 << 27) - 1, 1])).tolist() == [
        (1 << 27) * ((1 << 27) - 1) + 1, -(1 << 27) * ((1 << 27) - 1) + 3]
    with pytest.raises(ValueError):
        clusters.scaled(clusters.np.array([[1e9]]))


def test_lowest_hashes(spark):
    rows = [(hashlib.sha256(str(i).encode()).hexdigest(), i) for i in range(5000)]
    table = spark.createDataFrame(rows, "name string, i int")
    assert [r.i for r in common.lowest(table, "name", 70)] == [i for _, i in sorted(rows)[:70]]
    assert len(common.lowest(table.limit(3), "name", 70)) == 3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert phrases.collocations(docs).collect() == [] and mixing.mix(docs).collect() == []
    assert clusters.cluster(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
