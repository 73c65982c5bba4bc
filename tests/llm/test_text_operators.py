"""Text operators against the libraries they must match, exact round trips and held-out accuracy."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridwell.llm.compression_quality import fit_scorer, score_quality
from gridwell.llm.near_duplicates import duplicate_classes, first_of_each_class, fit_rarity
from gridwell.llm.packing import pack_documents
from gridwell.llm.pieces import decode_ids, encode_texts, round_trip_digests
from gridwell.llm.surrogates import replace_private, surrogate_collisions
from gridwell.llm.toxicity import fit_toxicity, score_toxicity
from gridwell.llm.url_filter import Rule, judge_urls
from gridwell.llm.warc import read_archives, write_archives

DOCS = "doc_id long, text string, `__text` string"
WORDS = ["river", "stone", "walks", "under", "green", "light", "paper", "seven", "cloud", "table", "house", "winter"]
ODD_TEXTS = [None, "", " ", "  two  spaces ", "日本 𐍈 é́ \t\n x", "ends, here. don't!", "a" * 3000, "▁x <s> 12 34", "same", "same"]


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *(prose(rng, 700) for _ in range(30))]
    return spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], DOCS).repartition(4)


def test_pieces_match_the_library_and_decode(odd_docs):
    lib = sentencepiece.SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    path = model("piece_bpe_32k.model")
    coded = encode_texts(odd_docs, path, ["doc_id", F.col("text").alias("original")])
    for r in decode_ids(coded, path, ["original", F.col("ids").alias("kept")]).collect():
        want = lib.encode(r.original or "")
        assert r.kept == want
        assert r.decoded == lib.decode(want)
    for r in round_trip_digests(odd_docs, path, ["text"]).collect():
        ids = lib.encode(r.text or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(lib.decode(ids).encode()).hexdigest()


def test_packing_holds_every_token_once_and_pads_nothing(odd_docs):
    lib = Tokenizer.from_file(model("word_bpe_49k.json"))
    rows = pack_documents(odd_docs, model("word_bpe_49k.json"), length=256).collect()
    pieces = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
    for d in odd_docs.collect():
        ids = np.array([*lib.encode(d.text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[d.doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())


def test_archives_round_trip_with_segments_and_revisits(spark, tmp_path):
    texts = ["é" * 500, None, "", "WARC/1.1\r\n\r\nnot a record", "é" * 500, "x", "x"]
    pages = [(7, "http://a/\r\nx", texts[0]), (3, None, texts[1]), (4, "u", texts[2]), (5, "u", texts[3]),
             (2, "u", texts[4]), (None, "u", texts[5]), (9, "u", texts[6])]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"), segment_bytes=64)
    got = {r.page_id: r for r in read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(pages)
    first = {2: None, 7: 2, 3: None, 4: 3, 5: None, 9: None, None: 9}
    for page, _, html in pages:
        data, r = (html or "").encode(), got[page]
        assert r.whole and r.refers_to == first[page]
        assert r.record_type == ("revisit" if first[page] is not None else "response")
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.payload is None if first[page] is not None else bytes(r.payload) == data


def test_near_duplicates_are_joined_and_others_left_alone(spark):
    rng = random.Random(1)
    base = [prose(rng, 200) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(base)]
    for k, t in enumerate(base[:4]):
        words = t.split()
        words[50] = "changed"
        rows += [(100 + k, " ".join(words)), (200 + k, t)]
    rows += [(300, base[5][:len(base[5]) // 3] + " " + prose(rng, 130)), (400, None), (401, ""), (402, "one two"), (403, "one two")]
    got = {r.doc_id: (r.class_id, r.class_size) for r in duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for k in range(4):
        assert got[k] == got[100 + k] == got[200 + k] == (k, 3)
    assert all(got[k] == (k, 1) for k in [*range(4, 12), 300])
    kept = first_of_each_class(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == sorted({c for c, _ in got.values()})
    assert got[400] == got[401] == (400, 2) and got[402] == got[403] == (402, 2)


def test_only_frequent_shingles_of_long_texts_reach_the_driver(spark, monkeypatch):
    def items(batches):
        for batch in batches:
            rows = [np.append(np.random.default_rng(i).integers(9, 1 << 32, 4300, np.uint32), np.uint32(7)) for i in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], names=["items"])

    sets = spark.range(1100).mapInArrow(items, "items binary")
    collected, collect = [], type(sets).collect
    monkeypatch.setattr(type(sets), "collect", lambda self: collected.append(collect(self)) or collected[-1])
    rarity = fit_rarity(sets)
    found, counts = np.unique(np.concatenate([np.frombuffer(r["items"], np.uint32) for r in collect(sets)]), return_counts=True)
    assert rarity.items.tolist() == found[counts >= 1.1].tolist() and rarity.of(np.array([7], np.uint32))[0] == 1
    assert max(map(len, collected)) < 10_000


def test_quality_and_toxicity_on_held_out_documents(spark):
    # Made-up texts: repeated junk is labelled poor, and "blorgh" stands in for an insult.
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        junk, toxic = i % 4 == 0, i % 5 == 0
        text = f"{rng.choice(WORDS)}!! ### " * 60 if junk else prose(rng, 80)
        words = text.split(" ")
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "blorgh")
        rows.append((i, " ".join(words)))
        labels.append((i, int(not junk), int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None), (9999, "")], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (9999, None, None)], "doc_id long, quality int, toxic int")
    train = known.where("doc_id % 3 <> 0 OR doc_id IS NULL")
    quality = {r.doc_id: r.score for r in score_quality(docs, fit_scorer(docs, train), ["doc_id"]).collect()}
    scorer = fit_toxicity(docs, train)
    toxicity = {r.doc_id: r.score for r in score_toxicity(docs, scorer, ["doc_id"]).collect()}
    held = [x for x in labels if x[0] % 3 == 0]
    assert np.mean([(quality[i] >= 0.5) == q for i, q, _ in held]) > 0.97
    assert np.mean([(toxicity[i] >= 0.5) == t for i, _, t in held]) > 0.97
    assert quality[9999] == quality[None] == 0.0 and toxicity[9999] < 0.5
    for disguise in ("bl0rgh", "b l o r g h", "blooorgh", "b.l.o.r.g.h"):
        assert "blorgh" in scorer.restored(f"you {disguise} there")


def test_surrogates_keep_kind_format_and_identity(spark):
    # Made-up personal data.
    texts = ["Mail Bob.Smith@mail.test or bob.smith@MAIL.test, call +1 (555) 123-4567 or 555-123-4567.", "from 10.2.33.4",
             "card 4539578763621486", "password=21df0bb2a77d9deb8d", "Mr. John Zimmer wrote", "nothing here, 12 apples", "", None]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    out = [r.text for r in replace_private(docs, "k").orderBy("doc_id").collect()]
    assert out[5:] == texts[5:]
    mail = out[0].split()
    assert mail[1].lower() == mail[3].rstrip(",").lower() and mail[1].endswith(".test.example") and "Smith" not in out[0]
    assert mail[5] == "+1" and "".join(filter(str.isdigit, mail[6] + mail[7])) == "".join(filter(str.isdigit, mail[9]))
    assert all(0 <= int(p) < 256 for p in out[1].split()[1].split(".")) and out[1] != texts[1]
    digits = [int(c) for c in out[2].split()[1]]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert out[3].startswith("password=") and set(out[3][9:]) <= set("0123456789abcdef") and out[3] != texts[3]
    assert out[4].startswith("Mr. ") and "John" not in out[4] and out[4].endswith(" wrote")
    many = spark.range(3000).select("id", F.concat(F.lit("ip 10.0."), (F.col("id") / 250).cast("int"), F.lit("."), F.col("id") % 250,
                                                   F.lit(" tel 555-010-"), F.lpad(F.col("id").cast("string"), 4, "0")).alias("text"))
    assert surrogate_collisions(many, "k").count() == 0


def test_phone_numbers_of_the_corpus_languages_are_replaced(spark):
    # Made-up numbers; those of one row are one number written in several ways.
    rows = [["+14155550123", "4155550123", "+1 (415) 555-0123", "14155550123", "415-555-0123"],
            ["+33 6 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78", "0612345678", "+33612345678", "+33 (0)6 12 34 56 78"],
            ["+49 30 12345678", "030 12345678", "030/12345678", "(030) 12345678", "03012345678", "+49 30 1234 5678"],
            ["+34 612 345 678", "612 345 678", "612345678", "612 34 56 78", "+34612345678"],
            ["+34 91 123 45 67", "91 123 45 67"], ["+44 20 7946 0958", "+442079460958", "020 7946 0958"]]
    numbers = [(i, n) for i, row in enumerate(rows) for n in row]
    docs = spark.createDataFrame([(k, f"Tel. {n}, 20 min") for k, (_, n) in enumerate(numbers)], "doc_id long, text string")
    same = {}
    for (i, n), r in zip(numbers, replace_private(docs, "k").orderBy("doc_id").collect()):
        new = r.text.removeprefix("Tel. ").removesuffix(", 20 min")
        assert new != n and [c for c in new if not c.isdigit()] == [c for c in n if not c.isdigit()], (n, r.text)
        same.setdefault(i, set()).add("".join(filter(str.isdigit, new))[-9:])
    assert all(len(digits) == 1 for digits in same.values()), same
    others = ["on 05-06-2020 12:30", "05.06.2020 12:30", "it cost 1234567 or 1,234,567.89", "0.612345678", "since 1700000000", "a612345678b"]
    docs = spark.createDataFrame(list(enumerate(others)), "doc_id long, text string")
    assert [r.text for r in replace_private(docs, "k").orderBy("doc_id").collect()] == others


def test_urls_follow_the_longest_rule(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x/")]
    urls = {"http://A.bad.ORG/x/1?q": "bad.org/x/", "https://bad.org/y": "org/", "http://notbad.org/x/": "org/",
            "http://bad.org": None, "bad.org/x/": None, None: None, "": None, "http://else.net/x/#a": None}
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r.rule for r in got] == list(urls.values())
    assert [r.verdict for r in got[:3]] == ["block", "allow", "allow"]
    assert (got[0].host, got[0].path) == ("a.bad.org", "/x/1") and (got[4].host, got[4].path) == ("", "")


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert duplicate_classes(docs).count() == 0
    assert pack_documents(docs, model("word_bpe_49k.json")).count() == 0
    assert round_trip_digests(docs, model("piece_bpe_32k.model"), ["doc_id"]).count() == 0
    assert score_quality(docs, fit_scorer(docs, labels), ["doc_id"]).count() == 0
    assert score_toxicity(docs, fit_toxicity(docs, labels), ["doc_id"]).count() == 0
    assert replace_private(docs, "k").count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_urls(pages, [Rule("allow", "org", "/")]).count() == 0
    write_archives(pages, str(tmp_path / "w"))
    assert read_archives(spark, str(tmp_path / "w")).count() == 0
