import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gridwell.llm import merkle_manifest
from gridwell.llm.merkle_manifest import prove_rows, row_digest

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """The top of a tree, and for each leaf the siblings before and after it on every level."""
    ways = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for way, at in zip(ways, places):
            way.append((nodes[at - 1] if at % 2 else "", nodes[at + 1] if at % 2 == 0 and at + 1 < len(nodes) else ""))
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [p // 2 for p in places]
    return nodes[0], ways


def expected(rows, changed):
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    groups = [list(g) for _, g in groupby(order, key=lambda r: r[1])]
    trees = [grow([leaf(*r) for r in g]) for g in groups]
    root, tops = grow([t for t, _ in trees])
    out = {}
    for group, (subroot, ways), top in zip(groups, trees, tops):
        for row, way in zip(group, ways):
            folded = changed(row)
            for before, after in way + top:
                folded = digest(before, folded, after)
            out[row[0]] = (leaf(*row), subroot, root, digest(*(b + a for b, a in way + top)), folded, folded == root)
    return out


@pytest.mark.parametrize("levels", [1, 2, 12])
@pytest.mark.parametrize("rows", [
    [(i, [None, "", "de", "en", "zh"][(i * i) % 5], f"tëxt {i}" if i % 4 else None) for i in range(83)],
    [(i, "en", "x") for i in range(8)],
    [(7, None, None)],
])
def test_manifest_equals_a_tree_built_level_by_level(spark, monkeypatch, rows, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 2 ** levels)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    changed = F.when(F.col("doc_id") % 3 == 0, row_digest(F.col("doc_id"), F.col("lang"), F.lit("other")))
    found = prove_rows(docs, COLUMNS, "lang", "doc_id", changed).collect()
    assert len(found) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in found} == expected(
        rows, lambda r: leaf(r[0], r[1], "other") if r[0] % 3 == 0 else leaf(*r))


def test_repeated_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "en", "a", 0), (1, "en", "a", 1), (None, "en", "b", 2)],
                                 "doc_id long, lang string, text string, root int")
    found = prove_rows(docs, COLUMNS, "lang", "doc_id", F.lit(None).cast("binary")).collect()
    assert len(found) == 3 and all(r.verified for r in found)
    assert prove_rows(docs.limit(0), COLUMNS, "lang", "doc_id", F.lit(None).cast("binary")).count() == 0
