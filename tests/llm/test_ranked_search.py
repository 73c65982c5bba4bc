import math
import re
from collections import Counter

import pytest

from gridwell.llm import ranked_search
from gridwell.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def scored_one_by_one(items, docs, k=10):
    """Every document scored for every item."""
    bags = [(doc, Counter(terms(text))) for doc, text in docs]
    total, words = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    holders = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        found = []
        for doc, bag in bags:
            damping = 25 + 75 * sum(bag.values()) * total // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * damping)) for t in terms(text) if bag[t])
            if score:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.fixture
def made_up():
    """Texts made up for the test: frequent words, rare ones, copies, nulls, signs only, and one long text."""
    docs = [(i, " ".join(f"w{(i * k) % (3 + k)}" for k in range(1, 2 + i % 17)) + " common" * (i % 3)) for i in range(300)]
    docs += [(1000 + i, "The same Text, twice over: naïve Straße 42") for i in range(40)]
    docs += [(2000, None), (2001, ""), (2002, "--- !!! ---"), (2003, "common w1 " * 3000), (2004, "ÀB àb\x00ab")]
    items = [(1, "w1 w2 w3 common"), (2, "the SAME text text"), (3, None), (4, ""), (5, "absent"), (6, "common"),
             (7, "straße ab àb ÀB"), (8, " ".join(f"w{i}" for i in range(20)))]
    return items, docs


@pytest.mark.parametrize("documents, first", [(1 << 15, 1 << 10), (37, 2)])
def test_best_documents_equal_scoring_all(spark, monkeypatch, made_up, documents, first):
    items, docs = made_up
    monkeypatch.setattr(ranked_search, "FIRST_READ", first)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", documents)
    found = best_documents(spark.createDataFrame(items, "item_id long, text string"), frame)
    assert sorted(map(tuple, found.collect())) == scored_one_by_one(items, docs)


def test_reading_stops_only_when_scores_are_settled():
    import numpy as np
    rng = np.random.default_rng(5)
    for _ in range(200):
        n = int(rng.integers(1, 60))
        ids = rng.permutation(n * 3)[:n]
        scores, lists = np.zeros(n, np.int64), []
        for _ in range(int(rng.integers(1, 6))):
            owners = rng.permutation(n)[:int(rng.integers(1, n + 1))]
            gains = np.sort(rng.integers(1, 6, len(owners)))[::-1]
            scores[owners] += gains
            lists.append((owners, gains))
        floor = int(rng.integers(1, 8))
        expected = sorted((-int(s), int(i)) for s, i in zip(scores, ids) if s >= floor)[:4]
        ranked_search.FIRST_READ, kept = 1, ranked_search.FIRST_READ
        try:
            best, places = ranked_search.best_of_shard(lists, ids, 4, floor)
        finally:
            ranked_search.FIRST_READ = kept
        assert list(zip((-best).tolist(), ids[places].tolist())) == expected


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(items, docs).count() == 0
    assert best_documents(items.limit(0), docs).count() == 0


def test_extra_columns_and_repeated_items(spark):
    docs = spark.createDataFrame([(1, "a b", 5, "x"), (None, "a b", 6, "y"), (2, "c", 7, "z")],
                                 "doc_id long, text string, score long, terms string")
    items = spark.createDataFrame([(9, "b", 1), (9, "b", 2)], "item_id long, text string, rank int")
    rows = best_documents(items, docs).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in sorted(rows, key=lambda r: r["rank"])] == [(9, 1, 1), (9, 2, None)]
