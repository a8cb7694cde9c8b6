"""Repeated passages, source divergence and whitening against plain versions.

All texts and vectors are made up here.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeward.llm import repeated_passages, source_divergence, whitening
from tests.llm.test_corpus_operators import SCHEMA, odd_rows, prose

COLUMNS = SCHEMA + ", runs string, version map<string,int>, total long"


def corpus(spark, rows, parts=5):
    """Rows with further columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, "clash", {"a": 1}, 1) for row in rows], COLUMNS).repartition(parts)


def plain_cut(rows, length):
    """Look every string up in a set of those seen before."""
    seen, result = set(), {}
    for key, text in sorted({row[:2] for row in rows}, key=lambda row: (row[0] is not None, row[0])):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = [True] * length
            seen.add(data[at:at + length])
        edges = [at for at, (a, b) in enumerate(zip([False, *gone], [*gone, False])) if a != b]
        result[key, text] = (len(data), edges, bytes(b for b, g in zip(data, gone) if not g))
    return result


@pytest.mark.parametrize("length", [20, 33, 100])
def test_cut_passages_match_a_plain_search(spark, length):
    passage = prose(77, 40)
    rows = [row for row in odd_rows() if row[0] is not None]
    rows += [(300 + i, prose(300 + i, 9) + passage[i:i * 9 + 60] + prose(400 + i, 9), "en", "s1") for i in range(12)]
    rows += [(320, "a" * 1500, "en", "s1"), (321, "ab" * 400 + "a" * 90, "en", "s1"), (322, None, "en", "s1"),
             (None, passage, "en", "s1"), (323, "é" * 99 + passage[:99], "en", "s1")]
    cut = repeated_passages.remove_repeats(corpus(spark, rows), length).collect()
    assert len(cut) == len(rows)
    wanted = plain_cut(rows, length)
    by_key = {key: value for (key, _), value in wanted.items()}
    assert len(by_key) == len(wanted)
    for row in cut:
        assert (row.n_bytes, row.removed, bytes(row.kept)) == by_key[row.doc], row.doc


def test_repeats_of_texts_longer_than_a_block(spark):
    text = prose(1, 25_000)
    rows = [(1, text, "en", "s"), (2, "x" + text[:90_000] + "y" + text[60_000:], "en", "s")]
    first, second = sorted(repeated_passages.remove_repeats(corpus(spark, rows, 2)).collect())
    wanted = plain_cut(rows, 100)
    assert (first.removed, second.removed) == (wanted[rows[0][:2]][1], wanted[rows[1][:2]][1])


def test_empty_tables_have_empty_results(spark):
    empty = corpus(spark, [])
    assert repeated_passages.remove_repeats(empty).count() == 0
    assert source_divergence.divergence(empty).count() == 0
    assert whitening.fit(whitening.usable(spark.createDataFrame([], "embedding array<float>"))) is None


def plain_divergence(rows, min_docs, top):
    counts, docs, result = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update({*terms})
    for lang in docs:
        kept = [term for term, n in docs[lang].items() if n >= min_docs]
        groups = {source: [n[t] for t in kept] for (of, source), n in counts.items() if of == lang}

        def prices(group):
            return [1 + 10**9 * (n + 5) // (sum(group) + 5 * len(kept)) for n in group]

        whole = prices([sum(n) for n in zip(*groups.values())])
        for source, group in groups.items():
            own = prices(group)
            pairs = [(-sum(abs(a - b) for a, b in zip(own, prices(other))), name.encode())
                     for name, other in groups.items() if name != source]
            terms = [(b - a, t.encode()) for a, b, n, t in zip(own, whole, group, kept) if n and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return result


@pytest.mark.parametrize("cells", [source_divergence.CELLS, 50])
def test_divergence_matches_a_plain_sum(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "CELLS", cells)  # few cells: several tasks for each language
    monkeypatch.setattr(source_divergence, "SOURCES", 2)
    rows = [*odd_rows(), (500, "A lone ÉTÉ text", "de", "s0"), (501, None, "de", "s1"), (502, "sé" * 9, "en", "new")]
    found = [tuple(row) for row in source_divergence.divergence(corpus(spark, rows), min_docs=3, top=4).collect()]
    assert len(found) == len({*found})
    assert {*found} == plain_divergence(rows, 3, 4)


def test_prices_stay_exact_beyond_64_bits():
    count, total = 12_345_678_901_234, 99_999_999_999_999
    assert source_divergence._prices(np.array([[count]]), np.array([total]), 7, 5)[0, 0] == 1 + 10**9 * (count + 5) // (total + 35)


def vectors(spark, matrix):
    rows = [(i, [float(c) for c in row], 1) for i, row in enumerate(matrix)]
    rows += [(-1, None, 1), (-2, [1.0, None] * 3, 1), (-3, [float("nan")] * 6, 1), (-4, [float("inf")] * 6, 1), (-5, [], 1), (-6, [1.0], 1)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long").repartition(3)


@pytest.mark.parametrize("kind", ["distinct", "equal", "flat"])
def test_whitening_matches_a_full_decomposition(spark, kind):
    numbers = np.random.default_rng(5)
    matrix = numbers.normal(size=(80, 6)) * [9, 5, 3, 2, 1, 0.5]
    if kind == "equal":  # eigenvalues that are all the same
        matrix = np.concatenate([np.eye(6), -np.eye(6)])
    if kind == "flat":  # two dimensions without any spread of their own
        matrix[:, 4], matrix[:, 5] = 2.0, 7.0
    usable = whitening.usable(vectors(spark, matrix))
    model = whitening.fit(usable, 5)
    x = np.floor(64 * matrix).astype("i8") + 1_000_000
    centred = x - x.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / len(x))[::-1]
    found = 4 if kind == "flat" else 5
    assert model.n == len(matrix) and np.allclose(model.values, values[:found], rtol=1e-12)
    assert np.allclose(model.vectors.T @ model.vectors, np.eye(found), atol=1e-12)
    white = whitening.whiten(usable, model)
    assert whitening.identity_error(white, found) < 1e-10
    for row in white.collect():
        assert int(row.deviation) == ((len(x) * x[row.vec_id] - x.sum(axis=0)) ** 2).sum()
        assert np.allclose(row.whitened, centred[row.vec_id] @ model.vectors / np.sqrt(model.values), atol=1e-9)


def test_constant_vectors_have_no_components(spark):
    model = whitening.fit(whitening.usable(vectors(spark, np.ones((9, 6)))))
    assert (model.n, len(model.values)) == (9, 0)


def test_inertia_counts_every_eigenvalue():
    numbers = np.random.default_rng(3)
    for size in (1, 2, 9, 40):
        square = numbers.normal(size=(size, size))
        matrix = square @ square.T
        values = np.linalg.eigvalsh(matrix)
        for bound in (values[:-1] + values[1:]) / 2:
            assert whitening.beyond(matrix, bound) == (values > bound).sum()


def test_intervals_inside_a_dense_spectrum_settle():
    numbers = np.random.default_rng(8)
    for trial in range(40):
        sample = numbers.normal(size=(200 + 50 * trial, 64)) * numbers.uniform(1, 1 + trial / 5, 64)
        matrix = np.cov(sample.T)
        values = np.linalg.eigvalsh(matrix)[::-1]
        pairs = [whitening.eigenpairs(matrix, *piece) for piece in whitening.intervals(matrix, 32)]
        found = np.sort(np.concatenate([own for own, _ in pairs]))[::-1]
        vectors = np.concatenate([own for _, own in pairs], axis=1)
        assert np.allclose(found, values[:len(found)], rtol=1e-12) and len(found) >= 32
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
