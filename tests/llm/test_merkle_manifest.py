"""The Merkle manifest against trees built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from comanda.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, now int"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root, and for each node the ways up: pairs of (left siblings, right siblings)."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            pair = nodes[i - i % 2:i - i % 2 + 2]
            way.append((pair[:i % 2], pair[i % 2 + 1:]))
        at = [i // 2 for i in at]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def expected(rows):
    """The manifest of documents (doc_id, text, lang, source, n_chars, now)."""
    parts = {}
    for doc_id, text, lang, source, n_chars, now in rows:
        parts.setdefault(lang, []).append((doc_id, plain_leaf(doc_id, source, lang, n_chars, text),
                                           plain_leaf(doc_id, source, lang, now, text)))
    langs = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    for lang in langs:
        parts[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    trees = {lang: climb([r[1] for r in parts[lang]]) for lang in langs}
    root, tops = climb([trees[lang][0] for lang in langs])
    found = []
    for lang, top in zip(langs, tops):
        for (doc_id, leaf, node), way in zip(parts[lang], trees[lang][1]):
            for left, right in way + top:
                node = digest(*left, node, *right)
            beside = "".join(x for left, right in way + top for x in left + right)
            found.append((doc_id, leaf, beside, trees[lang][0], root, node))
    return found


def run(spark, rows, folder):
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    leaves = documents.select("doc_id", F.col("lang").alias("part"), *(
        merkle_manifest.leaf(*map(F.col, ["doc_id", "source", "lang", n, "text"])).alias(name)
        for n, name in (("n_chars", "leaf"), ("now", "claimed"))))
    found = merkle_manifest.manifest(leaves, f"{folder}/manifest")
    return [tuple(r) for r in found.drop("sides", "claimed").collect()]


@pytest.mark.parametrize("sizes", [
    {"only": 1}, {"a": 2, "b": 1}, {None: 3, "": 2, "de": 1024, "en": 1025, "ä": 5, "z": 7},
    {"en": 2500, None: 1}])
def test_proofs_equal_a_plain_computation(spark, tmp_path, sizes):
    rows = [(2**60 + 3 * i + k, f"text {i} ö" if i % 5 else None, lang, "src" if i % 3 else None,
             i if i % 4 else None, i + i % 7 // 6 if i % 4 else None)
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    assert sorted(run(spark, rows, tmp_path)) == sorted(expected(rows))


def test_null_and_repeated_ids_and_rows_are_leaves_of_their_own(spark, tmp_path):
    rows = [(None, "x", "en", "a", 1, 2), (None, None, None, None, None, None),
            (4, "same", "en", "a", 4, 4), (4, "same", "en", "a", 4, 4),
            (4, "other", "en", "a", 5, None), (7, "", "en", "a", 0, 0)]
    found, wanted = run(spark, rows, tmp_path), expected(rows)
    assert sorted(found, key=repr) == sorted(wanted, key=repr)


def test_no_documents_have_no_proofs(spark, tmp_path):
    assert run(spark, [], tmp_path) == []


def test_a_proof_folds_to_the_root_for_the_true_leaf_only(spark, tmp_path):
    rows = [(i, "p", f"{i:064d}", f"{i:064d}") for i in range(9)]
    leaves = spark.createDataFrame(rows, "doc_id long, part string, leaf string, claimed string")
    for r in merkle_manifest.manifest(leaves, f"{tmp_path}/m").collect():
        assert merkle_manifest.fold(r.leaf, r.sides, r.beside) == r.root == r.folded_root
        assert merkle_manifest.fold("0" * 63 + "x", r.sides, r.beside) != r.root
