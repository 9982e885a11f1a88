"""Near-duplicate documents and vectors against comparisons of every pair."""

import math
import random

import numpy as np
import pytest
import xxhash

from logdelta.llm import graph, simhash, vectors


def _groups(ids, linked):
    """Smallest id reachable from each id, by brute force."""
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def _plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_masks_cover_every_pair_within_the_radius():
    masks = simhash.covering_masks(3)
    rng = random.Random(1)
    for _ in range(3000):
        changed = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(changed & (m % (1 << 64)) == 0 for m in masks)


def test_documents_group_as_by_comparing_every_pair(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n ", "One", "one two", "É É é"]
    for _ in range(15):
        base = [rng.choice(words) for _ in range(200)]
        for _ in range(8):
            copy = list(base)
            copy[rng.randrange(200)] = "changed"
            texts.append(" ".join(copy) if rng.random() < 0.8 else "\t".join(base).upper())
    texts += ["long " * 70_000]
    # A column with the name of a result column, which must not get in the way.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(spark, docs).collect()}
    prints = {i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    groups = _groups(prints, near)
    assert got == {i: (prints[i], groups[i]) for i in prints}
    assert len(near) > 20


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(spark, empty).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (39, 200), (200, 201)]
    got = {r.node: r.component for r in graph.components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for e in edges for n in e}
    assert got == {n: c for n, c in _groups(nodes, edges).items() if n != c}


@pytest.mark.parametrize("block, cell", [(1024, 8192), (16, 40)])
def test_vectors_link_as_by_comparing_every_pair(spark, monkeypatch, block, cell):
    monkeypatch.setattr(graph, "BLOCK", block)
    monkeypatch.setattr(vectors, "CELL", cell)
    rng = np.random.default_rng(3)
    rows = []
    for label in (0, 1, None):
        centres = rng.normal(size=(12, 8))
        for _ in range(120):
            rows.append(((centres[rng.integers(12)] + rng.normal(size=8) * 0.18).astype(np.float32).tolist(), label))
        rows += [rows[-1]] * 5
    odd = [None, [], [0.0] * 8, [1.0] * 7 + [math.nan], [1.0] * 7 + [math.inf], [1.0] * 7 + [None], [1.0, 2.0]]
    rows += [(v, 0) for v in odd]
    data = [(i, v, label, "x") for i, (v, label) in enumerate(rows)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, copies string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(spark, table).collect()}

    good = {i: np.array(v, float) for i, v, label, _ in data if label is not None and v and v not in odd}
    near = [
        (a, b)
        for a in good
        for b in good
        if a < b
        and data[a][2] == data[b][2]
        and good[a] @ good[b] / math.sqrt((good[a] @ good[a]) * (good[b] @ good[b])) >= 0.93
    ]
    groups = _groups(range(len(data)), near)
    counts = {i: sum(i in pair for pair in near) for i in groups}
    assert got == {i: (counts[i], groups[i], groups[i] == i) for i in groups}
    assert len(near) > 100


@pytest.mark.parametrize("centres, dims, gains", [(40, 16, True), (1, 64, False), (1, 2, True)])
def test_cells_never_compare_more_than_every_pair(centres, dims, gains):
    """Vectors around many centres, in all directions of many dimensions, and on a circle."""
    rng = np.random.default_rng(4)
    spread = 0.05 if centres > 1 else 1.0
    unit = vectors._unit(rng.normal(size=(centres, dims))[rng.integers(centres, size=3000)] * (centres > 1) + rng.normal(size=(3000, dims)) * spread)
    radius = math.sqrt(2 - 2 * 0.93) if dims > 2 else 0.05
    pivots = vectors.fewest_comparisons(unit[64:192], unit[:64], radius)
    assert (len(pivots) > 0) == gains
    if gains:
        home, member = vectors.cells_of(unit, pivots, radius)
        by_cell = sum(
            (n := int((home == c).sum())) * (n - 1) // 2 + n * (int(member[:, c].sum()) - n) for c in range(len(pivots))
        )
        assert vectors.comparisons(home, member) == by_cell < len(unit) * (len(unit) - 1) // 4


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_vectors(spark, empty).collect() == []
