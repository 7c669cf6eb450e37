"""Round trips of files, packing and URL verdicts on small made-up rows."""

import io
import random
import zlib

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from panelrisk.llm import store, packing, shards, urls, warc
from panelrisk.llm.tokens import Encoder, default_vocabulary

TEXTS = [None, "", " ", "a  b", "a \n b", "end ", "it's <|endoftext|> 12", "x  y", "Grüße, 世界\n\nneu", "word " * 5000 + "last"]


def test_cached_words_give_the_ids_of_the_whole_text():
    encoder = Encoder(default_vocabulary())
    encoder.known.room = 2000  # so that the cache is emptied on the way
    pick = random.Random(5)
    odd = ["".join(pick.choices("abéñЖя中ª²½٣\u0301\u00ad_'’sdtl19.,!?<|>😀\n\t\xa0\u3000     ", k=pick.randint(0, 40))) for _ in range(3000)]
    texts = TEXTS[1:] * 20 + odd
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_shards_give_the_ids_back_in_key_order(spark):
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(4)
    found = shards.write_shards(docs, default_vocabulary())
    root = "file:///"
    rows = shards.map_shards(found, root, lambda key, start, ids: {"key": key, "start": start, "ids": ids}, "key long, start long, ids binary").collect()
    expected, start = Encoder(default_vocabulary()).encode([t or "" for t in reversed(TEXTS)]), 0
    for row, ids in zip(sorted(rows), expected, strict=True):
        assert (row.start, bytes(row.ids)) == (start, ids + b"\2\0\0\0")
        start += len(row.ids) // 4


def test_plan_fills_sequences():
    counts = {7: 5, 5: 4, 3: 9, 10: 2, 1: 1}
    places = packing.plan(dict(counts), 10)
    taken = {}
    for p in places.itertuples():
        for i in range(p.times):
            taken.setdefault(p.sequence + i, []).append((p.offset, p.length))
    assert sum(places.times) == sum(counts.values())
    assert len(taken) == -(-sum(k * n for k, n in counts.items()) // 10)
    for pieces in taken.values():
        assert [o for o, _ in sorted(pieces)] == [0, *np.cumsum([x for _, x in sorted(pieces)])[:-1]]


def test_packing_is_gapless_and_complete(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, TEXTS[3])], "doc_id long, text string")
    rows = packing.pack(docs, default_vocabulary(), 64).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    ids = next(Encoder(default_vocabulary()).encode(TEXTS[-1:])) + b"\0\0\0\0"
    for r in (r for r in rows if r.doc_id == len(TEXTS) - 1):
        assert r.ids_crc32 == zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)])


@pytest.mark.parametrize("page_id", [0, 7, 2**62, 2**63 - 1, -5])
def test_record_ids_carry_page_ids(page_id):
    assert warc.page_of(warc.record_id(page_id)) == page_id


def test_archives_give_their_records_back():
    html = [b"", b"\r\n\r\n", "é".encode() * 100_000, b"<p>x</p>"]
    out = io.BytesIO()
    assert warc.write_records(out, (warc.to_record(i, b"http://a/ b", h, None, "2000-01-01T00:00:00Z") for i, h in enumerate(html))) == 4
    out.seek(0)
    found = [(warc.page_of(head["WARC-Record-ID"]), block.partition(b"\r\n\r\n")[2]) for head, block in warc.read_records(out)]
    assert found == list(enumerate(html))


def test_equal_payloads_revisit_the_largest_id(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, "u", ""), (3, None, "a"), (4, "u", "a"), (None, "u", "a"), (5, "u", "b")], "page_id long, url string, html string")
    rows = {(r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(warc.write_archives(pages), "file:///").collect()}
    assert rows == {(1, "revisit", 2), (2, "response", None), (3, "revisit", 4), (4, "response", None), (None, "revisit", 4), (5, "response", None)}


def test_url_rules_and_parts(spark):
    rows = {"http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "https://b.org/x#y": ("b.org", "/x", "org/", "allow"), "https://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
            "http://borg": ("borg", "", None, None), "no url": ("", "", None, None), None: ("", "", None, None)}
    got = urls.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(rows)], "page_id long, url string")).collect()
    for r, (host, path, rule, verdict) in zip(sorted(got), rows.values(), strict=True):
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_trees_rank_blocked_pages_higher(spark, data_root):
    parts = urls.with_rule(urls.with_parts(spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").select("page_id", "url"))).filter("ruled IS NOT NULL")
    unseen = F.pmod(F.xxhash64("page_id"), F.lit(5)) == 0
    seen = parts.filter(~unseen)
    suffixes = urls.suffix_statistics(seen)
    judged = urls.fit(seen, suffixes).transform(urls.assembled(urls.with_features(parts.filter(unseen), suffixes)))
    rows = judged.select("rawPrediction", (F.col("ruled") == "block").cast("double").alias("label"))
    assert BinaryClassificationEvaluator().evaluate(rows) > 0.6


def test_ids_are_those_of_the_unaltered_library():
    from tokenizers import Tokenizer

    plain, encoder = Tokenizer.from_file(default_vocabulary()), Encoder(default_vocabulary())
    texts = ["x <|endoftext|> y", "<|endoftext|>", "a <|endoftext| > b", " two  spaces <|endoftext|>", "plain words, here."]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoder.by_words


def test_other_vocabularies_get_whole_texts(tmp_path):
    from tokenizers import Tokenizer, pre_tokenizers

    other = Tokenizer.from_file(default_vocabulary())
    other.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    other.save(str(tmp_path / "other.json"))
    encoder, text = Encoder(str(tmp_path / "other.json")), "words that merge across, spaces in the end"
    assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids


def test_spark_names_of_s3_are_understood(monkeypatch):
    seen = []
    monkeypatch.setattr(store, "fs", type("fs", (), {"FileSystem": type("FileSystem", (), {"from_uri": seen.append})}))
    for uri in ("s3a://bucket/folder", "s3n://bucket", "file:///s3a:/x"):
        store.file_system(uri)
    assert seen == ["s3://bucket/folder", "s3://bucket", "file:///s3a:/x"]
