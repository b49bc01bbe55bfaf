"""Licence phrases against a plain search, and notices in changed wording."""

import random
import re

from comanda.llm import jobs, licence_index

MIT = next(n.text for n in licence_index.NOTICES if n.text.startswith("Permission is hereby"))
SCHEMA = "doc_id long, text string, label string, start int"


def run(spark, rows, folder):
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    df.write.parquet(f"{folder}/documents.parquet")
    return {r.doc_id: r for r in jobs.licence_notices(spark, str(folder)).collect()}


def plain(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in licence_index.PHRASES.items()
             for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_phrases_equal_a_plain_search(spark, tmp_path):
    dice = random.Random(5)
    parts = ["CC BY", "cc", "by", "General Public\nLicense", "general", "public", "license",
             "All rights", "reserved.", "é", "ö4", "_", "--", "x"]
    rows = [(i, "".join(dice.choice([" ", "-", ", ", "é", ""]) + p for p in dice.choices(parts, k=n)))
            for i, n in enumerate([1, 2, 5, 9, 30, 60] * 60)]
    # Phrases that would span two texts, empty texts between them, and a very long one.
    rows += [(1000, "x cc"), (1001, "by x"), (1002, None), (1003, ""), (1004, "general public"),
             (1005, " . "), (1006, "license"), (1007, "all rights reserved " * 90_000)]
    found = run(spark, rows, tmp_path)
    assert {i: tuple(found[i])[1:6] for i, _ in rows} == {i: plain(t) for i, t in rows}
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")}
               for r in found.values())


def test_notices_are_found_in_changed_wording_only_with_their_key_phrases(spark, tmp_path):
    rows = [(1, "word " * 50 + MIT), (2, "x. " + MIT.replace("obtaining a copy", "who gets any copy")),
            (3, MIT.replace("free of charge", "for a fee")), (4, "the MIT License"),
            (5, "Licensed under CC BY-NC 4.0."), (6, " ".join(sorted(MIT.split()))), (7, "Released"),
            (8, "Released under the MIT License. " * 3 + "Licensed under the Apache License, Version 2.0")]
    labels = {i: r.labels for i, r in run(spark, rows, tmp_path).items()}
    assert labels == {1: "mit", 2: "mit", 3: "", 4: "mit", 5: "cc-by,cc-by-nc", 6: "", 7: "",
                      8: "apache-2.0,mit"}


def test_no_documents(spark, tmp_path):
    assert run(spark, [], tmp_path) == {}
