"""Line, passage and near-duplicate removal against plain loops over small texts
that are made up here."""

import random

import numpy as np
import pytest

from seastate.llm import near_duplicates, repeated_lines, repeated_passages

DOCS = "doc_id long, text string, n string, size string"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Texts with shared passages and lines, copies with a few changed words,
    exact copies, empty and null ones, and a long one."""
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(10_000)}" for _ in range(n)]

    shared = words(80)
    base = words(300)
    found = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "One"), (None, "one")]
    for i in range(5, 25):
        near = list(base)
        for _ in range(i % 7):
            near[rng.randrange(300)] = "changed"
        found.append((i, " ".join(near)))
    found += [(i, "\n".join([*words(5), " ".join(shared[i % 20 :]), *words(9)])) for i in range(25, 45)]
    found += [(45, found[30][1]), (46, "\n".join(["a", "", "b ", "c", "d"])), (47, "x\na\nb\n\nc\ny")]
    found += [(48, " ".join(words(30_000))), (49, found[-1][1])]
    return found + [found[-1]]  # a repeated row


def _lines(texts):
    seen, out = {}, {}
    for i, text in texts:
        lines = (text or "").split("\n")
        worded = [(j, x.strip()) for j, x in enumerate(lines) if x.strip()]
        gone = set()
        for a, b, c in zip(worded, worded[1:], worded[2:]) if i is not None else ():
            first = seen.setdefault((a[1], b[1], c[1]), (i, a[0]))
            if first < (i, a[0]):
                gone.update(range(a[0], c[0] + 1))
        out[i] = None if text is None else "\n".join(x for j, x in enumerate(lines) if j not in gone)
    return out


def test_repeated_lines(spark, texts):
    got = repeated_lines.drop_repeated_lines(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: r.text for r in got} == _lines(texts)


def test_repeated_passages(spark, texts):
    first, want = {}, {}
    for i, text in texts:
        words = (text or "").split()
        gone = set()
        for j in range(len(words) - 49) if i is not None else ():
            if first.setdefault(tuple(words[j : j + 50]), i) < i:
                gone.update(range(j, j + 50))
        want[i] = [w for j, w in enumerate(words) if j not in gone]
    got = repeated_passages.drop_repeated_passages(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.text or "").split() for r in got} == want


def test_near_duplicates(spark, texts):
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        if i is not None:
            sets[i] = {tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicates(documents(spark, texts), k=3, percent=90).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_empty_tables(spark):
    none = documents(spark, [])
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert repeated_passages.drop_repeated_passages(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0


def test_sketches_never_differ_in_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(3)
    for size in (5, 700, 3000):
        shared = rng.integers(0, 2**64, size, dtype=np.uint64)
        for more in (1, size // 4, size):
            larger = np.concatenate([shared, rng.integers(0, 2**64, more, dtype=np.uint64)])
            wide = [near_duplicates.wide_sketch(s).view(np.uint64) for s in (shared, larger)]
            assert near_duplicates.flipped(*wide) <= more
            assert near_duplicates.flipped(*wide[::-1]) == near_duplicates.flipped(*wide)


def test_similar_sets_share_enough_parts():
    rng = np.random.default_rng(9)
    for size in (12, 90, 1300):
        for percent in (80, 90):
            whole = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            # The smallest similar set within it, and one of the same size that differs in as many.
            smaller = np.sort(rng.permutation(whole)[: -(-percent * len(whole) // 100)])
            swapped = int(near_duplicates.most_apart(len(whole), len(whole), percent)) // 2
            other = np.sort(np.concatenate([rng.permutation(whole)[swapped:], rng.integers(0, 2**64, swapped, dtype=np.uint64)]))
            for a, b in ((whole, smaller), (whole, other)):
                keys = [dict(zip(near_duplicates.bands(len(s), percent), near_duplicates.part_keys(s, percent), strict=True)) for s in (a, b)]
                enough = []
                for band in keys[0].keys() & keys[1].keys():
                    shared = len(np.intersect1d(keys[0][band], keys[1][band]))
                    enough.append(all(shared >= near_duplicates.shared_parts(len(s), band, percent) for s in (a, b)))
                assert any(enough)


def test_large_groups_of_near_copies_with_others_between(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(11)
    base = [f"w{rng.randrange(10_000)}" for _ in range(120)]
    texts = []
    for i in range(150):
        # Most are near copies of one text, some keep only half of it.
        words = base[:60] + [f"x{i}y{j}" for j in range(60)] if i % 10 == 0 else list(base)
        words[rng.randrange(120)] = "changed"
        texts.append((i, " ".join(words)))
    got = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i if i % 10 == 0 else 1 for i, _ in texts}
