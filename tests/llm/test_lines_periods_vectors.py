"""Shared lines, periodic runs and whitening on small made-up rows, against plain statements of their rules."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from socialmart.llm import lines, periods, queries, whitening
from socialmart.llm.words import split_words

#: Column names that the operators use themselves.
CLASHES = "a long, b long, n long, drops string, keeper long, weight long, runs long"


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages of shared and own lines: other case and spacing, nulls, blanks, repeats inside a page and a very long one."""
    rng = random.Random(2)
    shared = [f"a line that many pages share, number {i} ünd more" for i in range(12)] + ["short line", "", "  ", "nineteen characters", "twenty characters ok"]
    texts = []
    for i in range(80):
        own = [rng.choice(shared) if rng.random() < 0.5 else f"only page {i} has this line {rng.random()}" for _ in range(rng.randint(1, 9))]
        texts.append("\n".join(f" \t{x.upper()}\r" if rng.random() < 0.2 else x for x in own))
    texts += [None, "", "\n", "\n\n a \n", "\n".join(shared * 900), "TWENTY characters OK", "twenty characters ok "]
    return [(i * 7 % 101, t) for i, t in enumerate(texts)]


def without_shared_lines(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        out[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("held", [1, 1 << 22])
def test_shared_lines_go_as_stated(spark, pages, monkeypatch, held):
    monkeypatch.setattr(lines, "HELD", held)
    table = spark.createDataFrame([(*r, *[None] * 7) for r in pages], f"doc_id long, text string, {CLASHES}").repartition(7)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in lines.drop_repeated_lines(table).collect()}
    expected = without_shared_lines(pages)
    assert got == expected
    assert sum(d for _, d, _ in expected.values()) > 100


def test_shared_lines_survive_a_full_filter(spark, pages):
    rule = lines.LineRule(most_bits=lines.BLOCK_BITS)
    many = [*pages, (5000, "\n".join(f"line {i} of a page with very many lines" for i in range(150_000)))]
    got = {r.doc_id: (r.n_lines, r.n_dropped, hash(r.text)) for r in lines.drop_repeated_lines(spark.createDataFrame(many, "doc_id long, text string"), rule).collect()}
    assert got == {i: (n, d, hash(t)) for i, (n, d, t) in without_shared_lines(many).items()}


def test_shared_lines_with_null_and_repeated_ids(spark):
    line = "a line of more than twenty characters"
    rows = [(None, line), (4, f"{line}\nx"), (9, line), (9, f"y\n{line}")]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 4
    assert {(r.doc_id, r.n_dropped, r.text) for r in got} == {(4, 1, "x"), (9, 0, line), (9, 0, f"y\n{line}"), (None, 1, "")}


def runs_of(words, least=6, times=4):
    """All runs by trying every period at every place."""
    n, out = len(words), []
    for q in range(1, n // times + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smallest = next(p for p in range(1, q + 1) if all(words[k] == words[k + p] for k in range(i, i + length - p)))
            if length >= max(least, times * q) and smallest == q:
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def looping_text(rng, words):
    parts = []
    for _ in range(rng.randint(0, 5)):
        unit = rng.choices(words, k=rng.randint(1, 9))
        whole = unit * rng.randint(1, 8)
        parts += whole[: rng.randint(len(unit), len(whole))] + rng.choices(words, k=rng.randint(0, 3))
    return parts


def test_runs_equal_those_of_every_period_and_place():
    rng = random.Random(7)
    texts = [looping_text(rng, "abc"[: rng.randint(1, 3)]) for _ in range(1500)] + [["x"] * 5, ["x"] * 6, list("ab" * 4), list("ab" * 3 + "a"), []]
    words = split_words(pa.array([" ".join(t) for t in texts]))
    for rule in (periods.PeriodRule(), periods.PeriodRule(9, 3)):
        got = defaultdict(list)
        for text, start, length, period in periods.find_runs(words, rule).tolist():
            got[text].append((start - words.bounds[text], length, period))
        for i, text in enumerate(texts):
            assert got[i] == runs_of(text, rule.least_words, rule.least_periods), text


def test_runs_are_collapsed_and_reported(spark):
    rng = random.Random(9)
    texts = ["  ".join(looping_text(rng, ["x", "yé", "zz"])) for _ in range(60)] + [None, "", " \n", "w " * 50_000, "a b\tc " * 9 + "d"]
    long_unit = [f"w{i}" for i in range(3000)]
    texts.append(" ".join(long_unit * 5))
    table = spark.createDataFrame([(i, t, *[None] * 7) for i, t in enumerate(texts)], f"doc_id long, text string, {CLASHES}")
    found = {r.doc_id: r for r in queries.period_report(table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[ \t-\r]+", text or "") if w]
        runs = [(0, 15000, 3000)] if i == len(texts) - 1 else [(0, 50_000, 1)] if len(words) == 50_000 else runs_of(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        r = found[i]
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_a_dense_fit(spark, by_count):
    rng = np.random.default_rng(3)
    distinct = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * 60).astype(int) + 1_000_000
    x = distinct[np.concatenate([np.arange(300), rng.integers(0, 300, 500), np.zeros(900, int)])]
    rows = [(i, v, 1) for i, v in enumerate(x.tolist())]
    odd = [(-1, None, 1), (-2, [1, None, 3, 4, 5], 1), (-3, [], 1), (-4, [1, 2], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, x array<long>, weight long").repartition(6)
    got = {r.vec_id: r for r in whitening.whiten(table, "vec_id", "x", whitening.WhiteningRule(4, by_count)).collect()}
    fit = x if by_count else np.unique(x, axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-variance)[:4]
    expected = (x - fit.mean(0)) @ axes[:, order] / np.sqrt(variance[order])
    assert set(got) == set(range(len(x)))
    out = np.array([got[i].whitened for i in range(len(x))])
    assert np.allclose(out * np.sign(out[0] * expected[0]), expected, atol=1e-7)
    assert np.allclose(got[0].explained, variance[order] / variance.sum()) and got[0].identity_error < 1e-9
    totals = [int(t) for t in fit.sum(0)]
    assert all(int(got[i].deviation) == sum((len(fit) * int(v) - s) ** 2 for v, s in zip(x[i], totals)) for i in range(0, len(x), 50))


def test_whitening_of_equal_and_of_no_vectors(spark):
    schema = "vec_id long, x array<long>"
    (row,) = whitening.whiten(spark.createDataFrame([(1, [3, 4])], schema), "vec_id", "x").collect()
    assert (row.whitened, row.explained, row.n, row.deviation) == ([], [], 1, 0)
    assert whitening.whiten(spark.createDataFrame([], schema), "vec_id", "x").isEmpty()


def test_embeddings_are_whitened_by_component(spark, tmp_path):
    rows = [(i, [math.sin(i), math.cos(i * i), i % 7 / 3]) for i in range(50)] + [(90, None), (91, [1.0, None, 2.0]), (92, [1.0, float("nan"), 2.0]), (93, [1.0, float("inf"), 2.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in range(50) for c in (1, 2, 3)]
    assert math.isclose(sum(r.explained for r in got if r.vec_id == 0), 1)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lines.drop_repeated_lines(none).isEmpty() and periods.collapse_runs(none).isEmpty()
