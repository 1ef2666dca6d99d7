"""The manifest against a tree built in plain Python, on made-up rows."""

import zlib
from hashlib import sha256

import pytest

from gridledger.llm import merkle

SCHEMA = "doc_id long, source string, leaf string, place string, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and every leaf's siblings as one text."""
    proofs, level, under = [""] * len(leaves), list(leaves), [[k] for k in range(len(leaves))]
    while len(level) > 1:
        runs = [range(k, min(k + 3, len(level))) for k in range(0, len(level), 3)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf] += "".join(level[j] for j in run if j != k)
        level = [digest(*(level[k] for k in run)) for run in runs]
        under = [[leaf for k in run for leaf in under[k]] for run in runs]
    return level[0], proofs


def test_positions_and_siblings_in_a_log():
    for n in [1, 2, 3, 4, 8, 9, 10, 26, 27, 28, 80, 2186, 2187]:
        leaves = [digest(str(k)) for k in range(n)]
        height = merkle.levels(n)
        log = merkle.append_nodes(leaves, height)
        root, proofs = plain_tree(leaves)
        assert log[-1] == root
        for k in range(0, n, max(1, n // 50)):
            assert "".join(a + b for a, b in merkle.siblings(log, k, n, height)) == proofs[k]


@pytest.mark.parametrize("span_levels", [1, 7])
def test_manifest(spark, span_levels):
    rows = [(k * 7 % 101, ("b", None, "a", "", "é")[min(k % 23, 4)], digest(str(k)), "clash", "clash") for k in range(101)]
    rows += [(None, "a", digest("n"), None, None), (500, "alone", digest("x"), None, None), rows[5], rows[5]]
    by_source = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        by_source.setdefault(r[1], []).append(r)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([r[2] for r in by_source[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    expected = sorted(
        (str(r), trees[s][0], root, digest(trees[s][1][k] + above[names.index(s)]), root)
        for s in names for k, r in enumerate(by_source[s]))
    got = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), span_levels=span_levels).select(
        "*", merkle.proof_digest("steps").alias("proof"), merkle.fold("leaf", "steps").alias("folded")).collect()
    assert sorted((str(tuple(r)[:5]), r.subroot, r.root, r.proof, r.folded) for r in got) == expected
    assert merkle.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_that_change_no_longer_lead_to_the_root(spark, sf0001):
    texts = {r.doc_id: r for r in merkle.read(spark, sf0001, "documents").collect()}
    got = merkle.document_manifest(spark, sf0001).collect()
    assert len(got) == len(texts) and len({r.root for r in got}) == 1
    for r in got:
        row = texts[r.doc_id]
        fields = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
        written = "".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
        assert r.leaf == digest(written)
        assert r.verified == (r.folded_root == r.root)
    tampered = {k for k, r in texts.items() if zlib.crc32(str(k).encode()) % 2 == 0 and "\n" in (r.text or "")}
    assert {r.doc_id for r in got if not r.verified} == tampered
