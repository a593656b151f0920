"""Fingerprint groups, clusters and spelling variants against plain versions, on rows made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from citystream.llm import centroids, jobs, simhash, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def save(spark, tmp_path, table, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    return str(tmp_path)


def components(ids, linked):
    """The smallest id that each one reaches over links."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if least[b] < least[a] and linked(a, b):
                    least[a], changed = least[b], True
    return least


def texts(seed=5):
    """Long texts with few words changed, among short and odd ones."""
    pick = random.Random(seed)
    line = lambda n: [pick.choice("ka ti Ro été SU ma ne po".split()) + str(pick.randrange(50)) for _ in range(n)]
    base = line(400)
    found = [" ".join(line(pick.randint(1, 60))) for _ in range(40)]
    for changes in range(40):
        copy = list(base)
        for _ in range(changes // 4):
            copy[pick.randrange(len(copy))] = "other" + str(pick.randrange(99))
        found.append("\t \n".join(copy))
    return found + [found[0]] * 3 + [None, "", " \n", "x", "X", "a b", "a b c", "long" * 30 + " word " * 3]


def plain_fingerprint(text):
    found = WORD.findall(lower(text))
    n = min(3, len(found))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + n]).encode(), 42) for i in range(len(found) - n + 1)] if n else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [7, simhash.BLOCK])
def test_fingerprints_are_those_of_single_texts(monkeypatch, block):
    import pyarrow as pa

    monkeypatch.setattr(simhash, "BLOCK", block)
    rows = texts()
    assert [int(x) % 2**64 for x in simhash.fingerprints(pa.array(rows), 3)] == [plain_fingerprint(text) for text in rows]


def test_groups_are_the_components_of_all_close_fingerprints(spark, tmp_path):
    rows = [(i, text, "clash") for i, text in enumerate(texts())]
    folder = save(spark, tmp_path, "documents", rows + [rows[3], (None, "no id", "clash")], "doc_id long, text string, component_id string")
    bits = {i: plain_fingerprint(text) for i, text, _ in rows}
    least = components(list(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2)
    found = jobs.fingerprint_groups(spark, folder).collect()
    expected = [(i, f"{bits[i]:016x}", least[i]) for i in [*bits, 3]] + [(None, f"{plain_fingerprint('no id'):016x}", None)]
    assert Counter(tuple(r) for r in found) == Counter(expected)
    assert len(set(least.values())) < len(set(bits.values())) - 3


def test_links_reach_exactly_two_bits(spark):
    pick = random.Random(1)
    base = pick.getrandbits(63)
    near = [base, base ^ 1, base ^ 1 ^ (1 << 62), base ^ 0b11100, base ^ 0b11]
    pairs = simhash.similar_fingerprints(spark.createDataFrame([(x,) for x in near], "bits long"), 1).collect()
    assert all((a ^ b).bit_count() <= 2 for a, b in pairs)
    assert {x for pair in pairs for x in pair} == {near[0], near[1], near[2], near[4]}


def test_variants_of_fingerprints_are_shuffled_once(spark):
    links = simhash.similar_fingerprints(spark.createDataFrame([(1,), (2,), (2,), (None,)], "bits long"), 1)
    assert [tuple(link) for link in links.collect()] == [(1, 2)]
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert plan[plan.rindex("Initial Plan") :].count("Exchange hashpartitioning(variant") == 1


def plain_clusters(rows, count, rounds):
    vectors = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    middle = [vectors[i] for i in order[:count]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(middle)), key=lambda c: (square(v, middle[c]), c))
    for _ in range(rounds):
        held = {}
        for i, v in vectors.items():
            held.setdefault(nearest(v), []).append(v)
        middle = [[sum(x) // len(held[c]) for x in zip(*held[c])] if c in held else old for c, old in enumerate(middle)]
    return {i: (c := nearest(v), square(v, middle[c]), hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest()) for i, v in vectors.items()}


@pytest.mark.parametrize("size", [0, 25, 400])
def test_clusters_equal_those_of_all_distances(spark, tmp_path, size):
    pick = np.random.default_rng(size)
    middles = pick.normal(size=(12, 64))
    rows = [(i, (middles[i % 12] * (i % 5 > 0) + pick.normal(scale=0.2, size=64) * (i % 7 > 0)).astype(np.float32).tolist()) for i in range(size)]
    odd = [(10_000, None), (10_001, [1.0] * 63), (10_002, [None] + [1.0] * 63), (10_003, [math.nan] * 64), (10_004, [math.inf] * 64), (10_005, [])]
    folder = save(spark, tmp_path, "embeddings", rows + odd, "vec_id long, embedding array<float>")
    expected = plain_clusters(rows, 40, 5)
    found = jobs.embedding_clusters(spark, folder).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r.inertia == sum(d for _, d, _ in expected.values())
        assert r.cluster_inertia == sum(d for c, d, _ in expected.values() if c == r.cluster)


def test_bounds_spare_most_searches():
    pick = np.random.default_rng(2)
    middles = pick.integers(-1000, 1000, size=(20, 8))
    vectors = middles[pick.integers(0, 20, 5000)] + pick.integers(-20, 20, size=(5000, 8))
    now, searched = centroids.Centroids(middles), []
    state = (np.zeros(5000, int), np.ones(5000, int), np.full(5000, np.inf), np.zeros(5000))
    search = centroids.Centroids.search
    centroids.Centroids.search = lambda self, v, a, b: (searched.append(len(v)), search(self, v, a, b))[1]
    try:
        state = now.assign(vectors, *state)
        centroids.Centroids(middles + 1, middles).assign(vectors, *state)
    finally:
        centroids.Centroids.search = search
    assert searched[1] < searched[0] / 100


def plain_variants(rows, slip):
    counts = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(run)
            chance = zlib.crc32(f"{doc}:{word}".encode())
            if chance % slip == 0:
                word = word[: chance % len(word)] + word[chance % len(word) + 1 :]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    found = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit(word, w))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        found[word] = (form, n, len(near), counts[form] if form else None)
    def root(word):
        return root(found[word][0]) if found[word][0] else word
    return {(word, form, root(word), n, near, form_n) for word, (form, n, near, form_n) in found.items()}


def test_variants_are_those_of_all_pairs(spark, tmp_path):
    pick = random.Random(4)
    stems = ["letters", "Lettérs", "lettrs", "leters", "wording", "wordings", "wordingss", "Übermut", "übermut", "short", "banana", "bananas", "×÷×÷×÷"]
    rows = [(i, " ".join(pick.choices(stems, weights=[4**(k % 5) for k in range(len(stems))], k=60)) + pick.choice(["", "-letters,LETTERS_lettersĀ", " 1st"])) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "x"), (303, "chained " * 6 + "chainedx " * 40 + "chainedxy " * 300)]
    folder = save(spark, tmp_path, "documents", [(*row, 7) for row in rows], "doc_id long, text string, n long")
    found = jobs.word_variants(spark, folder).collect()
    expected = plain_variants(rows, 199)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert any(form and root != form for _, form, root, *_ in expected)


def test_lists_of_edits_do_not_pass_through_one_machine(spark):
    near = spelling.near_words(spark.createDataFrame([("letters", 9), ("lettets", 5), ("wording", 7)], "word string, n long").repartition("word"))
    assert {tuple(row) for row in near.collect()} == {("letters", "lettets", 5), ("lettets", "letters", 9)}
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_no_documents_have_no_words(spark, tmp_path):
    folder = save(spark, tmp_path, "documents", [], "doc_id long, text string")
    assert jobs.word_variants(spark, folder).count() == 0
    assert jobs.fingerprint_groups(spark, folder).count() == 0
    assert spelling.edits(b"") == {b""} | {bytes([s]) for s in range(spelling.SYMBOLS)}
