"""Names and addresses here are made up for the test."""

from pyspark.sql import functions as F

from gridwell.llm import surrogates
from gridwell.llm.surrogates import GIVEN_NAMES, clashing_entities, exchanged_names, replace_private


def test_listed_names_are_exchanged_within_their_list_by_the_key():
    names = exchanged_names("k")
    for group in GIVEN_NAMES:
        assert {names[n] for n in group} == set(group) and all(names[n] != n for n in group)
    assert len({tuple(exchanged_names(k).items()) for k in ("ab", "ba", "c", "d")}) == 4  # also for keys with equal letters


def test_no_other_name_becomes_a_listed_one(spark):
    made_up = [a + b + c + d for a in "AEIOU" for b in "bcdfghjklmnpqrstvwxyz" for c in "bcdfghjklmnpqrstvwxyz" for d in "aeiou"]
    listed = {n for names in GIVEN_NAMES for n in names}
    docs = spark.createDataFrame([(w,) for w in made_up if w not in listed], "w string")
    new = [r[0] for r in docs.select(surrogates.person_surrogate(F.col("w"), "k")).collect()]
    assert len(set(new)) == len(new) and not listed & set(new)


def test_entities_with_one_surrogate_are_told_apart(spark, monkeypatch):
    docs = spark.createDataFrame([("mail a@b.org or c@d.org",), ("again C@d.org",), (None,)], "text string")
    assert clashing_entities(docs, "k").count() == 0
    usual = surrogates.surrogate
    monkeypatch.setattr(surrogates, "surrogate", lambda e, key: F.lit("x@y.example") if key == "k" else usual(e, key))
    first, again, _ = [r.text for r in replace_private(docs, "k").collect()]
    one, other = first.removeprefix("mail ").split(" or ")
    assert one != other and again.lower() == f"again {other}".lower()
