"""Spelling variants against a comparison of all words with all others."""

import random
import re
from collections import Counter

import pytest

from comanda.llm import spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    n = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t))
    n = {w: k for w, k in n.items() if k >= 5 and len(w) >= 6}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    forms = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    forms = {w: v for w, v in forms.items() if n[v] >= 5 * n[w]}
    found = []
    for w in n:
        root = w
        while root in forms:
            root = forms[root]
        found.append((w, forms.get(w), root, n[w], len(near[w]), n.get(forms.get(w))))
    return sorted(found)


def run(spark, texts):
    rows = [(t, "clash", 1) for t in texts]
    df = spark.createDataFrame(rows, "text string, word string, n int").repartition(3)
    return sorted(tuple(r) for r in spelling_variants.variants(df).collect())


# With few words in a trie, tries are cut into parts that all meet.
@pytest.mark.parametrize("trie_words", [spelling_variants.TRIE_WORDS, 7])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, trie_words):
    monkeypatch.setattr(spelling_variants, "TRIE_WORDS", trie_words)
    dice, words = random.Random(3), []
    for _ in range(700):  # made-up words of few letters, so many are near each other
        word = "".join(dice.choices("aeéÀtß", k=dice.choice([5, 6, 6, 7, 7, 8, 20])))
        words += [word] * dice.choice([1, 4, 5, 6, 25, 26, 130, 700])
    words += ["kettle"] * 700 + ["ketttle"] * 120 + ["ketttlex"] * 9  # a chain of forms
    dice.shuffle(words)
    texts = [" 1".join(words[i:i + 500]) for i in range(0, len(words), 500)]
    found = run(spark, texts)
    assert found == expected(texts)
    assert any(root not in (word, form) for word, form, root, *_ in found if form)


def test_odd_texts(spark):
    long = "ab" * 20_000
    texts = [None, "", "12 ...", "Letter's LETTER letter letter\nletter letter", "Straße STRASSE İİ",
             " ".join([long] * 5), " ".join([long + "c"] * 30), "ÀÉÎÕÜý " * 5, "àÉÎÕÜý " * 26]
    assert run(spark, texts) == expected(texts)
    assert run(spark, [None, ""]) == run(spark, []) == []
