"""Disguised words are found in whatever script, case or sign they are written."""

import numpy as np
import pytest

from gridwell.llm.toxicity import NOT_WORD, SYMBOLS, CharModel, ToxicityScorer, disguise_marks

# Made-up words that stand in for insults.
INSULTS = ["blorgh", "gremlot", "trúnko", "дурпак"]


@pytest.fixture(scope="module")
def scorer():
    words = dict.fromkeys(INSULTS, 4.0)
    return ToxicityScorer(words, CharModel(np.zeros(SYMBOLS ** 3), words))


def found(scorer, text):
    low = text.lower()
    return scorer.toxic_words_in(low, int(disguise_marks(["first", low, ""])[1]))


@pytest.mark.parametrize(("written", "word"), [
    ("blorgh", "blorgh"), ("bl0rgh", "blorgh"), ("blooOoOrgh", "blorgh"), ("BLOoorgh", "blorgh"), ("gr€mlot", "gremlot"),
    ("trúúúúnko", "trúnko"), ("дурррпак", "дурпак"), ("ДуРрРпак", "дурпак"), ("b l o r g h", "blorgh"), ("д у р п а к", "дурпак"),
])
def test_disguised_words_are_found(scorer, written, word):
    text = f"you {written}, there"
    restored = NOT_WORD.sub(" ", scorer.restored(text).lower()).split()
    assert word in restored
    assert found(scorer, text) >= set(restored) & set(INSULTS)


@pytest.mark.parametrize(("written", "word"), [
    ("8 l o r g h", "blorgh"), ("( 8 l o r g h", "blorgh"), ("6 r e m l o t", "gremlot"), ("+ r ú n k o", "trúnko"),
    ("bl" + "o" * 90 + "rgh", "blorgh"), ("bl0000rgh", "blorgh"), ("gr€€€€mlot", "gremlot"), ("bl" + "0" * 90 + "rgh", "blorgh"),
    ("3 7 b l o r g h", "blorgh"),
])
def test_signs_may_begin_or_stretch_a_word(scorer, written, word):
    text = f"you {written}, there"
    assert word in NOT_WORD.sub(" ", scorer.restored(text)).split()
    assert word in found(scorer, text)


def test_rows_of_numbers_stay_as_written(scorer):
    assert scorer.restored("got 1 2 3 4 5 and 10.0.1.7.3") == "got 1 2 3 4 5 and 10.0.1.7.3"
