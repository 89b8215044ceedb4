"""Near-duplicate vectors, whitening and spelling variants against brute force on small rows."""

from collections import Counter

import numpy as np
import pytest

from airtrend.llm import spelling, vector_duplicates, whitening
from airtrend.llm.spelling import document_words, near_words, spelling_groups
from airtrend.llm.vector_duplicates import linked_vectors, similar
from airtrend.llm.whitening import Spectrum, whiten

VECTORS = "vec_id long, label int, vector array<double>, node string, cells int"


def made_up_vectors(seed=0, groups=30, size=12):
    """Groups of close vectors, copies, scaled copies, and every kind of unusable row."""
    rng, rows = np.random.default_rng(seed), []
    for group in range(groups):
        base = rng.normal(size=size)
        for copy in range(1 + group % 6):
            rows.append((group % 3, base + rng.normal(size=size) * 0.04 * copy))
    rows += [(0, rows[4][1]), (0, rows[4][1] * 3), (1, rows[4][1]), (None, rows[4][1])]
    out = [(i, label, vector.tolist()) for i, (label, vector) in enumerate(rows)]
    odd = [None, [0.0] * size, [None, *out[0][2][1:]], [float("nan"), *out[0][2][1:]], [float("inf"), *out[0][2][1:]], out[0][2][:-1], []]
    out += [(len(out) + i, 0, vector) for i, vector in enumerate(odd)]
    return [(*row, "clash", 7) for row in out]


def expected_links(rows, threshold):
    def usable(v):
        return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    links = {r[0]: set() for r in rows}
    for a in rows:
        for b in rows:
            if a[0] != b[0] and a[1] is not None and a[1] == b[1] and usable(a[2]) and usable(b[2]) and len(a[2]) == len(b[2]):
                x, y = np.array(a[2]), np.array(b[2])
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                    links[a[0]].add(b[0])
    return links


@pytest.mark.parametrize("tile", [vector_duplicates.TILE, 5])
def test_linked_vectors_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_duplicates, "TILE", tile)
    rows = made_up_vectors()
    links = expected_links(rows, 0.98)
    found = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert len(found) == len(rows) and sum(map(len, links.values())) > 50
    for i, own in links.items():
        seen, waiting = {i}, [i]
        while waiting:
            new = links[waiting.pop()] - seen
            seen |= new
            waiting += new
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (len(own), min(seen), min(seen) == i), i


def test_rows_without_an_id_and_empty_tables_of_vectors(spark):
    rows = [(None, 0, [1.0, 0.0], "", 0), (4, 0, [1.0, 0.0], "", 0), (4, 0, [1.0, 0.0], "", 0), (None, 0, [0.0, 1.0], "", 0)]
    found = linked_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r["n_links"], r["component_id"] or 0) for r in found) == [(0, 0), (2, 4), (2, 4), (2, 4)]
    empty = spark.createDataFrame([], VECTORS)
    assert linked_vectors(empty).count() == whiten(empty).count() == 0


def test_limits_of_rounded_products_never_hide_a_pair():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 1500))
    near = base + rng.normal(size=base.shape) * rng.uniform(0.15, 0.25, size=(40, 1))
    cosine = (base @ near.T) / np.linalg.norm(base, axis=1)[:, None] / np.linalg.norm(near, axis=1)
    assert 5 < (cosine >= 0.98).sum() < 40
    assert (similar(base, near, 0.98) == (cosine >= 0.98)).all()


def test_spectrum_keeps_up_with_rows_and_merges():
    rng = np.random.default_rng(2)
    rows = np.rint(rng.normal(size=(500, 9)) * 50)
    rows[:, 3], rows[:, 5] = rows[:, 4], 0
    parts = [Spectrum(9) for _ in range(3)]
    for part, own in zip(parts, (rows[:3], rows[3:200], rows[200:])):
        part.add_rows(own)
        parts[0].add(part) if part is not parts[0] else None
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    assert parts[0].n == 500 and np.allclose(parts[0].mean, rows.mean(axis=0))
    assert np.allclose(parts[0].vectors * parts[0].values @ parts[0].vectors.T, scatter, atol=1e-6 * scatter.max())
    assert np.allclose(parts[0].vectors.T @ parts[0].vectors, np.eye(9), atol=1e-10)


def test_whitening_matches_a_full_decomposition(spark):
    rows = [r for r in made_up_vectors()]
    got = {(r["vec_id"], r["component"]): r for r in whiten(spark.createDataFrame(rows, VECTORS), components=3).collect()}
    # A zero vector counts here; unusable ones do not.
    kept = {r[0]: np.floor(256 * np.array(r[2])).astype(int) for r in rows
            if r[2] is not None and len(r[2]) == 12 and all(x is not None and np.isfinite(x) for x in r[2])}
    fitted = np.unique(np.stack(list(kept.values())), axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fitted.T.astype(float), bias=True))
    assert len(got) == 3 * len(kept)
    for c in (1, 2, 3):
        expected = np.array([(x - sums / n) @ directions[:, -c] / np.sqrt(variances[-c]) for x in kept.values()])
        found = np.array([got[i, c]["whitened"] for i in kept])
        assert np.allclose(found * np.sign(found @ expected), expected, atol=1e-9)
        first = got[next(iter(kept)), c]
        assert first["n"] == n and first["identity_error"] < 1e-9 and abs(first["explained"] - variances[-c] / variances.sum()) < 1e-12
    assert all(got[i, 1]["deviation"] == ((n * x - sums) ** 2).sum() for i, x in kept.items())


def test_equal_vectors_have_no_directions(spark):
    assert whiten(spark.createDataFrame([(i, 0, [1.0, 2.0], "", 0) for i in range(3)], VECTORS)).count() == 0


def edits(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet} | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def made_up_words():
    """Words over a small alphabet with many slips, so that most have several near words."""
    rng, words = np.random.default_rng(3), []
    for k in range(60):
        word = "".join(rng.choice(list("abné"), 7 + k % 5))
        words += [word] * (40 if k % 3 else 2)
        for _ in range(12):
            words += [rng.choice(sorted(edits(word, "abné")))] * 2
    return [*words, "a" * 3000, "a" * 3001, "a" * 3000, "a" * 3001, "short", "short", None, "", "unmatched", "unmatched", "onlyonce"]


@pytest.mark.parametrize("common, block", [(spelling.COMMON, spelling.BLOCK), (2, 6)])
def test_spelling_groups_match_brute_force(spark, monkeypatch, common, block):
    monkeypatch.setattr(spelling, "COMMON", common)
    monkeypatch.setattr(spelling, "BLOCK", block)
    words = made_up_words()
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 7).items() if c >= 2}
    near = {w: edits(w, "abné") & n.keys() if len(w) < 100 else n.keys() & {"a" * 3000, "a" * 3001} - {w} for w in n}
    form = {w: min(own, key=lambda x: (-n[x], x)) for w, own in near.items() if own}
    form = {w: f for w, f in form.items() if n[f] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = spelling_groups(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()
    assert len(found) == len(n) and len(form) > 50
    for r in found:
        f = form.get(r["word"])
        assert tuple(r) == (r["word"], f, root(r["word"]), n[r["word"]], len(near[r["word"]]), n.get(f))


def test_words_of_odd_texts(spark):
    texts = spark.createDataFrame([(None,), ("",), ("Él ÉTÉ-naïve x1y Straße",)], "text string")
    assert [r[0] for r in document_words(texts).collect()] == ["Él", "ÉtÉ", "naïve", "x", "y", "straße"]
    assert spelling_groups(spark.createDataFrame([], "word string")).count() == 0
    assert near_words(spark.createDataFrame([("abcdefg", 2)], "word string, n long")).count() == 0
