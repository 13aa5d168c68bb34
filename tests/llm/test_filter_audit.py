"""The filter audit against running every order on small, made-up documents."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from citysense.llm import filter_audit

PLAIN = " ".join(f"word{i}" for i in range(60))
# Made-up documents: copies within and across sources, nulls, repeated ids, and texts that fail one filter or several.
ROWS = [
    (1, "a", PLAIN, "x"), (2, "a", PLAIN, "x"), (3, "b", PLAIN, "x"), (4, None, None, "x"), (5, "", "", "x"), (6, "b", "Too SHORT $", "x"),
    (7, "a", "again " * 80, "x"), (8, "a", "again " * 80 + "|", "x"), (9, "b", PLAIN.upper(), "x"), (9, "b", PLAIN.upper(), "x"),
    (10, "b", PLAIN.upper(), "x"), (None, "a", PLAIN, "x"), (None, "a", PLAIN, "x"), (11, "a", "é" * 19 + "A", "x"), (12, "a", "é" * 20 + "A", "x"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (6, 0, 1), (7, None, None), (9, 1, None), (99, 1, 1), (2, 0, 0)]


def every_order(rows, labels):
    smallest, marks = {}, defaultdict(lambda: [False, False])
    for i, _, text, *_ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, good, toxic in labels:
        marks[i][0] |= good == 1
        marks[i][1] |= toxic == 1
    parts, out = defaultdict(list), []
    for i, source, text, *_ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and i > smallest[text]}
        parts[source or ""].append(({f for f, hit in failed.items() if hit}, *marks[i]))
    for part, docs in parts.items():
        steps, total = [], Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                removed, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                total[f] += len(removed)
                steps.append((f, part, "".join(order), step, len(left), len(removed), sum(f in d[0] for d in docs) - len(removed),
                              sum(d[0] == {f} for d in docs), sum(d[1] for d in removed), sum(d[2] for d in removed)))
        out += [(*row, total[f]) for f, *row in steps]
    return sorted(out)


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(ROWS, "doc_id long, source string, text string, failed string").repartition(3),
            spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int"))


def test_equals_running_every_order(tables):
    assert sorted(map(tuple, filter_audit.filter_interactions(*tables).collect())) == every_order(ROWS, LABELS)


def test_empty_tables(tables):
    docs, labels = tables
    assert filter_audit.filter_interactions(docs.filter("false"), labels).count() == 0
    unlabelled = filter_audit.filter_interactions(docs, labels.filter("false"))
    assert unlabelled.count() == 3 * 600 and unlabelled.filter("good_lost + toxic_lost > 0").count() == 0


def test_potential_differences_are_mean_removals():
    random = np.random.default_rng(3)
    fails = random.integers(0, 32, 500)
    worth = np.array([[np.count_nonzero(fails & c) for c in range(32)]])
    potential = filter_audit.potentials(worth)[0]
    for i in range(5):
        removals = [worth[0, sum(1 << k for k in o[:o.index(i) + 1])] - worth[0, sum(1 << k for k in o[:o.index(i)])] for o in permutations(range(5))]
        assert potential[31] - 5 * potential[31 ^ 1 << i] == sum(removals)
