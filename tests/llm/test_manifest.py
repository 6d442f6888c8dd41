"""The manifest's trees, proofs and folded roots against hashing every node again."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starfold.llm import merkle_manifest as M
from starfold.llm import midstates
from starfold.session import new_work_dir


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes, k):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i:i + k])) for i in range(0, len(out[-1]), k)])
    return out


def way(tree, at, k):
    """(left siblings, right siblings) at every level."""
    for nodes in tree[:-1]:
        first = at // k * k
        yield nodes[first:at], nodes[at + 1:first + k]
        at //= k


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keep small shuffle partitions apart, as large tables would."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


@pytest.mark.parametrize(("fan_out", "unit_levels"), [(2, 12), (2, 2), (3, 2), (5, 1)])
def test_matches_plain_hashing(spark, monkeypatch, fan_out, unit_levels):
    monkeypatch.setattr(M, "UNIT_LEVELS", unit_levels)
    sizes = {None: 1, "": 2, "de": 33, "en": 61, "É": 7}
    rows = [(100 * n + i, name, sha(f"{name}{i}"), sha(f"other {i}") if i % 3 == 0 else sha(f"{name}{i}"), "x", 5)
            for n, (name, size) in enumerate(sizes.items()) for i in range(size)]
    records = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, found string, tree string, at long").drop("tree", "at")
    folder = new_work_dir(spark, "manifest-test")
    M.write_manifest(records.repartition(4), "lang", folder, fan_out)
    got = {r.doc_id: r for r in M.prove(spark, folder, "found", fan_out).collect()}
    trees = [levels([r[2] for r in rows if r[1] == name], fan_out) for name in sizes]
    top = levels([t[-1][0] for t in trees], fan_out)
    assert len(got) == len(rows)
    for doc, name, leaf, found, *_ in rows:
        n, i = doc // 100, doc % 100
        steps = [*way(trees[n], i, fan_out), *way(top, n, fan_out)]
        folded = found
        for left, right in steps:
            folded = sha("".join([*left, folded, *right]))
        r = got[doc]
        assert (r.leaf, r.subroot, r.root, r.folded_root) == (leaf, trees[n][-1][0], top[-1][0], folded)
        assert bytes(r.siblings).hex() == "".join("".join(left + right) for left, right in steps)
        assert (r.folded_root == r.root) == (leaf == found)


def test_repeated_and_missing_ids_and_no_records(spark):
    kind = "doc_id long, lang string, leaf string"
    rows = [(None, None, sha("a")), (None, None, sha("b")), (1, "en", sha("c")), (1, "en", sha("c")), (1, "en", sha("d"))]
    for records in (rows, []):
        folder = new_work_dir(spark, "manifest-test")
        M.write_manifest(spark.createDataFrame(records, kind), "lang", folder)
        got = M.prove(spark, folder).collect()
        assert sorted(r.leaf for r in got) == sorted(r[2] for r in records)
        assert all(r.folded_root == r.root for r in got)


def test_record_digest_parts_fields(spark):
    values = [("ab", None, 3), ("a", "b3", None), (None, "é", -1)]
    found = spark.createDataFrame(values, "a string, b string, c long").select(M.record_digest(F.col("a"), F.col("b"), F.col("c")).alias("d")).collect()
    plain = ["".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row) for row in values]
    assert [r.d for r in found] == [sha(t) for t in plain]


def test_resumed_states_give_standard_digests():
    digests = midstates.from_bytes([hashlib.sha256(bytes([i])).digest() for i in range(4)])
    state = np.repeat(midstates.START, 4, 1)
    for _ in range(3):
        state = midstates.absorb(state, midstates.in_hex(digests))
    found = midstates.to_bytes(midstates.finish(state, np.full(4, 3)))
    assert found == [hashlib.sha256(3 * hashlib.sha256(bytes([i])).hexdigest().encode()).digest() for i in range(4)]
