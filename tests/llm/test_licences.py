"""Licence passages against the coefficient of every passage."""

import os
import random
from collections import Counter

import pytest

from socialmart.llm import licences


def coefficient(a, b):
    a, b = (Counter(zip(x, x[1:])) for x in (a, b))
    return 2 * sum((a & b).values()) / (sum(a.values()) + sum(b.values()))


def test_the_best_passage_is_found(spark):
    rng = random.Random(8)
    templates = {f"t{i}": " ".join(rng.choices("abcdef", k=rng.randint(6, 25))) for i in range(3)}
    rows = []
    for i in range(150):
        middle = rng.choice(list(templates.values())).split()
        for _ in range(rng.randint(0, 3)):
            middle[rng.randrange(len(middle))] = rng.choice("abcxyz")
        rows.append((i, " ".join([*rng.choices("abcxyz", k=rng.randint(0, 12)), *middle, *rng.choices("abcxyz", k=rng.randint(0, 12))])))
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), templates, 0.8).collect()
    best = {}
    for r in found:
        words = rows[r.doc_id][1].split()[r.first_word : r.first_word + r.n_words]
        assert abs(coefficient(words, templates[r.licence].split()) - r.dice) < 1e-12
        best[r.doc_id] = max(best.get(r.doc_id, 0), r.dice)
    for i, text in rows:
        words = text.split()
        top = max(coefficient(words[a:b], t.split()) for t in templates.values() for a in range(len(words)) for b in range(a + 2, len(words) + 1))
        assert abs(best.get(i, 0) - (top if top >= 0.8 else 0)) < 1e-12
    assert len(best) > 75


def test_long_licences_match_themselves(spark, tmp_path):
    # A made-up licence of repeated clauses, and the texts that the system has, if any.
    rng = random.Random(3)
    clauses = [" ".join(rng.choices(["the", "work", "of", "you", "may", "not", "licence", "source"], k=12)) for _ in range(40)]
    (tmp_path / "long").write_text("\n".join(rng.choices(clauses, k=300)))
    system = "/usr/share/common-licenses"
    texts = licences.licence_files(str(tmp_path)) | (licences.licence_files(system) if os.path.isdir(system) else {})
    texts = {name: text for name, text in texts.items() if list(texts.values()).count(text) == 1}
    rows = [(i, f"Some words before.\n{text}\nAnd after.") for i, text in enumerate(texts.values())]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), texts).collect()
    exact = {(r.doc_id, r.licence) for r in found if r.dice == 1}
    assert exact >= set(enumerate(texts))


@pytest.mark.parametrize("text", [None, "", "word"])
def test_templates_without_bigrams_match_nothing(spark, text):
    assert licences.find_licences(spark.createDataFrame([(1, "word word"), (2, None)], "doc_id long, text string"), {"t": text}).isEmpty()
