import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridwell.llm.byte_pairs import SPLIT, ByteCodec, byte_pair_digests, decode_ids, encode_texts


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codecs(ranks):
    with open(ranks, "rb") as f:
        own = ByteCodec(f.read())
    return own, tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=own.ranks, special_tokens={})


def test_equals_the_library_on_any_text(codecs):
    own, library = codecs

    @settings(max_examples=400, deadline=None)
    @given(st.one_of(st.text(max_size=200), st.text("ab", max_size=400), st.text("aé中 \n\x1c'sS1-", max_size=300)))
    def check(text):
        ids = own.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()

    check()


@pytest.mark.parametrize("text", ["a" * 30_001, "ab" * 9_999 + "c", "-" * 20_000 + "=", " " * 5_000, "été" * 7_001])
def test_seams_of_long_words_settle(codecs, text):
    own, library = codecs
    assert own.encode(text).tolist() == library.encode_ordinary(text)


def test_tables_with_odd_rows(spark, ranks, codecs):
    rows = [(1, "It's 42 naïve words", 5), (1, "It's 42 naïve words", 6), (2, None, 7), (3, "", 8), (None, "x", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = encode_texts(docs, ranks, ["doc_id"])
    assert sorted(len(r.ids) for r in encoded.collect()) == sorted(len(codecs[1].encode_ordinary(t or "")) for _, t, _ in rows)
    decoded = decode_ids(encoded, ranks, ["doc_id"]).collect()
    assert sorted(bytes(r.decoded) for r in decoded) == sorted((t or "").encode() for _, t, _ in rows)
    digests = byte_pair_digests(docs, ranks, ["doc_id"]).collect()
    assert len(digests) == 5 and len({r.ids_sha256 for r in digests}) == 3
    assert byte_pair_digests(docs.limit(0), ranks, ["doc_id"]).count() == 0
