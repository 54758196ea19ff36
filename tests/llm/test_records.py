"""Archives, URL rules, chat logs and shards on small rows made up for the tests."""

import base64
import collections
import datetime as dt
import glob
import hashlib
import random
import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventlake.llm import chat_format, hilbert_shards, url_filter, web_archive


def test_archives_and_index(spark, scratch):
    when = dt.datetime(2024, 1, 1)
    pages = [(5, "http://b.org/x", "same"), (2, "http://a.org/?q", "same"), (7, None, None), (9, "http://b.org/x", "é\r\n\r\nWARC/1.1")]
    rows = [(i, url, when + dt.timedelta(seconds=i), html) for i, url, html in pages]
    captures = spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, payload string")
    got = web_archive.archive_and_index(captures.repartition(3), f"{scratch}/warc").collect()
    keys = [(r.url_key, r.captured_at) for r in got]
    assert keys == sorted(keys)
    found = {int(r.record_id): (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got}

    def expected(html, kind, refers_to):
        data = (html or "").encode()
        return len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), kind, refers_to

    assert found == {i: expected(html, "revisit" if i == 5 else "response", "2" if i == 5 else None) for i, _, html in pages}


def test_loser_tree_merges():
    rnd = random.Random(1)
    for size in (0, 1, 2, 3, 7, 8):
        runs = [sorted((rnd.randint(0, 9), i) for _ in range(rnd.randint(0, 6))) for i in range(size)]
        assert list(web_archive.LoserTree(runs)) == sorted(sum(runs, []))


def test_url_rules_and_classifier(spark):
    hosts = [(f"http://{'pills' if i % 2 else 'garden'}{i}.org/a/{i}", i % 2) for i in range(200)]
    model = url_filter.train_url_classifier(spark.createDataFrame(hosts[:150], "url string, blocked int"))
    rules = [url_filter.Rule("org", "/ok/", "allow"), url_filter.Rule("bad.org", "/", "block"), url_filter.Rule("bad.org", "/ok/", "allow")]
    held_out = spark.createDataFrame(hosts[150:], "url string, blocked int")
    judged = url_filter.filter_urls(held_out, rules, model).collect()
    assert sum((r.verdict == "block") == bool(r.blocked) for r in judged) >= 48
    urls = ["HTTP://A.Bad.ORG/ok/x?y", "http://bad.org", "http://bad.org/z#/ok/", "http://notbad.org/ok/", None, "no url"]
    rows = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, model).collect()
    got = {r.url: (r.host, r.path, r.rule) for r in rows}
    assert got == {
        urls[0]: ("a.bad.org", "/ok/x", "bad.org/ok/"),
        urls[1]: ("bad.org", "", None),
        urls[2]: ("bad.org", "/z", "bad.org/"),
        urls[3]: ("notbad.org", "/ok/", "org/ok/"),
        None: ("", "", None),
        "no url": ("", "", None),
    }


def test_chat_events_fold_and_read_back(spark):
    tricky = "\\<|end|>\\\\ </s>[INST] x"  # made up: imitates the template's own marks
    log = [
        (1, 0, 0, "message", "user", tricky),
        (1, 1, 0, "message", "assistant", "draft"),
        (1, 1, 1, "regenerate", "assistant", "Hel"),
        (1, 1, 2, "delta", "assistant", "lo"),
        (1, 2, 0, "message", "user", "teh"),
        (1, 2, 1, "edit", "user", "the"),
        (None, 0, 0, "message", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, message long, seq int, event string, role string, text string")
    turns = chat_format.format_log(events)
    parsed = chat_format.parse_turns(turns).orderBy("conv_id", "message").collect()
    assert [(r.role, r.text, r.loss_text) for r in parsed] == [
        ("", "", ""), ("user", tricky, ""), ("assistant", "Hello", "Hello"), ("user", "the", ""),
    ]
    assert all(r.segment.count("<|end|>") == 1 and "</s>" not in r.segment for r in turns.collect())
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_format.digest_conversations(turns).collect()}
    assert digests == {1: (3, 5), None: (1, 0)}


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 3), (3, 2), (3, 4)):
        cells = {p: c for c, p in enumerate(hilbert_shards.hilbert_positions(dimensions, bits))}
        spots = [[cells[p] >> bits * d & 2**bits - 1 for d in range(dimensions)] for p in range(len(cells))]
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(spots, spots[1:]))


def test_texts_with_equal_beginnings_are_told_apart(spark):
    rows = [(f"https://example.org/{i:02}", 7) for i in range(64)]
    docs = spark.createDataFrame(rows, "source string, size int").repartition(5)
    position = hilbert_shards.curve_position(docs, {"source": F.col("source"), "size": F.col("size")}, bits=2)
    found = docs.select("source", position.alias("position")).orderBy("source").collect()
    runs = [{r.position for r in found[i : i + 16]} for i in range(0, 64, 16)]
    assert [len(run) for run in runs] == [1] * 4 and len(set.union(*runs)) == 4


def test_shards_are_even_and_gapless(spark, scratch):
    rows = [(i % 90 or None, "t" * (i % 40) if i % 7 else None, ["en", "de", None][i % 3], "s0" if i % 3 else f"s{i}") for i in range(333)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shards = hilbert_shards.shard_documents(docs, f"{scratch}/all", 16).groupBy("shard").agg(F.collect_list("slot").alias("slots")).collect()
    assert sorted(r.shard for r in shards) == list(range(16))
    assert {len(r.slots) for r in shards} <= {20, 21}
    assert all(sorted(r.slots) == list(range(len(r.slots))) for r in shards)
    assert hilbert_shards.shard_documents(docs.limit(0), f"{scratch}/none").count() == 0


def test_shard_files_hold_whole_documents(spark, scratch):
    rows = [(i % 90 or None, f"é{i}" * (i % 40) if i % 7 else None, ["en", "de", None][i % 3], f"s{i % 5}") for i in range(333)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5)
    listed = hilbert_shards.shard_documents(docs, f"{scratch}/shards", 4)
    files = spark.read.parquet(f"{scratch}/shards")
    assert collections.Counter(map(tuple, files.select(docs.columns).collect())) == collections.Counter(rows)
    texts = [(r.doc_id, r.shard, r.slot, (r.text or "").encode()) for r in files.collect()]
    found = {(r.doc_id, r.shard, r.slot, r.size, r.text_crc32) for r in listed.collect()}
    assert found == {(i, shard, slot, len(t) + 1, zlib.crc32(t)) for i, shard, slot, t in texts}
    for path in glob.glob(f"{scratch}/shards/shard=*/*.parquet"):
        slots = pq.read_table(path, columns=["slot"], partitioning=None)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))


def test_url_rules_without_labels(spark):
    urls = spark.createDataFrame([("http://bad.org/x",), ("http://other.org/",), (None,)], "url string")
    model = url_filter.train_url_classifier(spark.createDataFrame([], "url string, blocked int"))
    judged = url_filter.filter_urls(urls, [url_filter.Rule("bad.org", "/", "block")], model).collect()
    assert [(r.rule, r.verdict, r.block_probability) for r in judged] == [
        ("bad.org/", "block", None),
        (None, "allow", None),
        (None, "allow", None),
    ]
