"""Licence names against plain patterns, and notices in made-up texts."""

import random
import re

from citysense.llm import licenses

MIT, APACHE, GPL = (text for _, _, text in licenses.NOTICES[:3])


def places(text):
    folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    found = [(i, label) for name, label in licenses.COUNTED_NAMES.items() for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
    starts = [i for i, _ in found]
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def scanned(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    return [tuple(r)[1:] for r in sorted(license_rows(rows), key=lambda r: r["doc_id"])]


def license_rows(docs):
    return licenses.license_report(docs).collect()


def test_names_equal_plain_search(spark):
    choose = random.Random(5)
    pool = "gnu general public license License apache APACHE cc by CC-BY by-nc mit é licensé K 4 ; \n".split(" ")
    texts = [" ".join(choose.choices(pool, k=choose.randrange(40))) for _ in range(400)]
    texts += [None, "", "cc", "by", "gnu general public", "license", "x " * 300_000 + "mit-license", "K cc by"]
    assert [row[:5] for row in scanned(spark, texts)] == [places(t) for t in texts]


def test_notices(spark):
    reworded = MIT.replace("obtaining", "who is obtaining").replace("without limitation", "but not limited to")
    texts = ["before " * 9 + reworded + " after", MIT[:60], APACHE.replace("Apache", "Other").replace("in compliance", "as allowed"), GPL.upper(),
             "free of charge a copy of this software without restriction sublicense " * 50, "Licensed under CC BY-NC 4.0."]
    rows = scanned(spark, texts)
    assert [row[5] for row in rows] == ["mit", "", "", "gpl", "", "cc-by,cc-by-nc"]
    assert all(0 <= row[6] <= 1 and (row[6] > 0) == (row[5] != "") for row in rows)


def test_repeated_rows_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "MIT License", 5), (1, "MIT License", 5), (None, None, 6)], "doc_id long, text string, score long")
    assert sorted(r["n_base"] for r in license_rows(docs)) == [0, 1, 1]
    assert license_rows(docs.filter("false")) == []
