"""Personal data: the patterns against plain ones, the field against enumeration, and what it adds.

All addresses and numbers here are made up for the test.
"""

import itertools
import random
import re

import numpy as np
import pytest

from quarry.llm import private

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = "".join(str(int(d) * (1 + i % 2)) if int(d) * (1 + i % 2) < 10 else str(int(d) * 2 - 9) for i, d in enumerate(reversed(digits)))
            good = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 15 < len(digits) < 20 and sum(map(int, doubled)) % 10 == 0, "phone": 7 < len(digits) < 16}[kind]
            if good:
                found.append((private.KINDS.index(kind), *m.span()))
    return found


def test_patterns_find_what_plain_ones_find():
    rnd = random.Random(4)
    texts = ["".join(rnd.choices(alphabet, k=rnd.randrange(60))) for alphabet in ("a1.@_-é ", "0123456789. ", "0019 -.+()", "+12 ().-@a") for _ in range(3_000)]
    texts += ["a@b.c_x@d.e", "a@b@c.d", "1.2.3.4.5.6.7.8", "4539578763621486", "4539-5787 63621486", "+1 (386) 555-3733"]
    for text in texts:
        assert private.pattern_spans(text) == plainly(text), text


def test_long_runs_take_no_longer():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "+1 " * 100_000, "a@" * 100_000, "1 " * 100_000 + "x@"):
        private.pattern_spans(run)
        private.tokens_of([run], 10)


def test_marginals_equal_enumeration_without_rings():
    rng = np.random.default_rng(2)
    pull, bonds = rng.normal(0, 1, (6, 3)), rng.normal(0, 1, (2, 3, 3))
    links = np.array([[0, 1, 0], [1, 2, 1], [1, 3, 0], [4, 5, 1]])
    total, chance, pairs = 0.0, np.zeros((6, 3)), np.zeros((2, 3, 3))
    for kinds in itertools.product(range(3), repeat=6):
        weight = np.exp(sum(pull[i, k] for i, k in enumerate(kinds)) + sum(bonds[s, kinds[a], kinds[b]] for a, b, s in links))
        total += weight
        chance[np.arange(6), kinds] += weight
        for a, b, s in links:
            pairs[s, kinds[a], kinds[b]] += weight
    found, expected = private.link_marginals(pull, links, bonds)
    assert found == pytest.approx(chance / total, abs=1e-3)
    assert expected == pytest.approx(pairs / total, abs=1e-3)


def test_repeated_and_partial_data_are_added(spark):
    rnd = random.Random(1)
    number = lambda: f"({rnd.randrange(200, 999)}) {rnd.randrange(200, 999)}-{rnd.randrange(1000, 9999)}"
    texts = [f"call +1 {number()} now, version {rnd.randrange(9)}.0 of {rnd.randrange(10, 99)}" for _ in range(300)]
    texts += [f"word {rnd.randrange(99)} and x{rnd.randrange(999)} here" for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, kind int")
    model = private.fit_privacy(docs)
    odd = ["é +1 (386) 555-3733, then 555-3733 again", "(386) 555-3733", "version 4.0 of 77", None, "", "no data"]
    found = private.with_personal_data(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), model)
    spans = {r["doc_id"]: [(s["kind"], odd[r["doc_id"]][s["start"] : s["end"]], s["by_pattern"]) for s in r["spans"]] for r in found.collect()}
    assert spans == {0: [("phone", "+1 (386) 555-3733", True), ("phone", "555-3733", False)], 1: [("phone", "(386) 555-3733", False)], 2: [], 3: [], 4: [], 5: []}


def test_tables_without_data(spark):
    docs = spark.createDataFrame([(1, "no data"), (1, None), (None, "a@b.c")], "doc_id long, text string")
    assert private.fit_privacy(docs.limit(0)) is None
    assert private.fit_privacy(docs.filter("text = 'no data'")) is None
    assert private.with_personal_data(docs.limit(0), None).count() == 0
    assert sorted(len(r.spans) for r in private.with_personal_data(docs, None).collect()) == [0, 0, 1]
