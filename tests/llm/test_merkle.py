"""Manifests against a plain recursive tree, and proofs that fail for changed rows only."""

import os
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskloom.llm import merkle


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def tree(nodes):
    """The root, and each node's proof: per level its sibling, or None, and whether that comes first."""
    proofs, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for proof, i in zip(proofs, at):
            proof.append((level[i ^ 1] if i ^ 1 < len(level) else None, i % 2 == 1))
        at = [i // 2 for i in at]
        level = [H(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


def expected(rows):
    """{leaf digest: (subroot, root, proof)} of (group, key, digest) rows."""
    groups = {}
    for group, key, digest in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append(digest)
    trees = [tree(digests) for digests in groups.values()]
    root, upper = tree([subroot for subroot, _ in trees])
    return sorted((d, subroot, root, proof + above) for digests, (subroot, proofs), above in zip(groups.values(), trees, upper) for d, proof in zip(digests, proofs))


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_proofs_of_odd_groups(spark, tmp_path, levels):
    sizes = {None: 3, "": 1, "b": 9, "ä": 17, "a": 2, "Z": 16}
    rows = [(g, i if i else None, H(f"{g}{i}"), "x") for g, n in sizes.items() for i in range(n)] + [("b", 4, H("b4"), "x"), ("b", 4, H("other"), "x")]
    leaves = spark.createDataFrame(rows, "g string, k bigint, digest string, place string").repartition(5)
    proved = merkle.merkle_proofs(leaves, "g", ["k"], f"file://{tmp_path}/m", levels)
    assert proved.columns == ["g", "k", "digest", "place", "subroot", "root", "proof"]
    got = proved.withColumn("folded", merkle.fold("digest", "proof")).collect()
    assert sorted((r.digest, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == expected([r[:3] for r in rows])
    assert all(r.folded == r.root and r.place == "x" for r in got)
    assert merkle.merkle_proofs(leaves.where("false"), "g", ["k"], f"file://{tmp_path}/none", levels).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = spark.read.parquet(os.path.join(path, "documents.parquet")).select("doc_id", "source", "lang", "n_chars", "text").collect()
    want = {d: rest for d, *rest in expected([(r.lang, r.doc_id, leaf(*r)) for r in docs])}
    got = {r.doc_id: r for r in merkle.document_manifest(spark, path).collect()}
    assert len(got) == len(docs)
    for doc in docs:
        r, (subroot, root, proof) = got[doc.doc_id], want[leaf(*doc)]
        assert (r.leaf, r.subroot, r.root) == (leaf(*doc), subroot, root)
        assert r.proof_sha256 == H(*[sibling or "" for sibling, _ in proof])
        changed = zlib.crc32(str(doc.doc_id).encode()) % 7 == 0 and doc.n_chars is not None
        node = leaf(doc.doc_id, doc.source, doc.lang, doc.n_chars + 1, doc.text) if changed else leaf(*doc)
        for sibling, first in proof:
            node = H(sibling or "", node) if first else H(node, sibling or "")
        assert r.folded_root == node and r.verified == (not changed)


def test_equal_texts_in_different_fields_differ(spark):
    rows = spark.createDataFrame([("ab", None), (None, "ab"), ("a", "b"), ("", "-"), (None, None)], "a string, b string")
    assert rows.select(merkle.row_digest(["a", "b"]).alias("d")).distinct().count() == 5
    assert rows.select(merkle.row_digest(["a", F.col("b")]).alias("d")).first().d == leaf("ab", None)
