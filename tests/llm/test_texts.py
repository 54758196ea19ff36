"""The text operations against brute-force versions on small, odd rows made up for the tests."""

import base64
import collections
import hashlib
import random
import re

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from eventlake.llm import byte_bpe, decontaminate, language_model, quality_rules, repeated_passages, simhash

DOCS = "doc_id long, text string, lang string, source string"


def documents(spark, texts):
    rows = [(i if i != 3 else None, t, ["en", None, "fr"][i % 3], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], DOCS).repartition(3)


def odd_texts():
    rnd = random.Random(5)
    parts = ["the", "The.", "café", "漢字", "don't", "'s", "  ", "\n", "\t", "12", "a", "!?", "#", "\x1c", " "]
    made = ["".join(rnd.choice(parts) + rnd.choice([" ", "", "\n"]) for _ in range(rnd.randint(0, 60))) for _ in range(60)]
    return [None, "", " ", "a", "one two", "word " * 3000, *made]


def by_id(rows):
    return sorted(tuple(-1 if v is None else v for v in r) for r in rows)


@pytest.fixture()
def ranks_path(tmp_path):
    """A small vocabulary made for the test: all bytes and a few merges."""
    tokens = [bytes([b]) for b in range(256)] + [b"th", b"the", b" t", b" the", b"or", b"wor", b"\xc3\xa9", b"'s", b"  "]
    path = tmp_path / "small.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    return str(path)


def test_pieces_match_the_split_pattern():
    pattern = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    rnd = random.Random(2)
    letters = list("aé1 \n\t'strevmld!") + ["'re", "  ", " '"]
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randint(1, 12))) for _ in range(5000)]
    begins = np.cumsum([0, *map(len, texts)])
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    starts = np.flatnonzero(byte_bpe.piece_starts(points, begins[:-1])).tolist()
    expected = [b + m.start() for b, t in zip(begins.tolist(), texts) for m in pattern.finditer(t)]
    assert starts == expected


def test_tokens_decode_to_the_text(spark, ranks_path):
    texts = odd_texts()
    encoded = byte_bpe.encode_texts(documents(spark, texts).withColumn("whole", F.col("text")), ranks_path)
    rows = byte_bpe.decode_tokens(encoded, ranks_path).collect()
    assert len(rows) == len(texts) + 1
    assert all(bytes(r.decoded) == (r.whole or "").encode() for r in rows)
    assert max(max(r.token_ids, default=0) for r in rows) > 255


def test_quality_counts(spark):
    texts = odd_texts()
    got = quality_rules.judge_quality(documents(spark, texts)).collect()
    expected = []
    for i, text in [*enumerate(texts), (0, texts[0])]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        again = {j + k for j in range(len(words) - 7) if windows[tuple(words[j : j + 8])] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        counts = len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed
        expected.append((None if i == 3 else i, *counts))
    assert by_id(tuple(r)[:7] for r in got) == by_id(expected)
    assert not any(r.kept for r in got if r.base_failed)


def test_fingerprints(spark):
    texts = odd_texts()

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = simhash.near_duplicates(documents(spark, texts)).select("doc_id", "fingerprint").collect()
    rows = [(None if i == 3 else i, f"{fingerprint(t):016x}") for i, t in [*enumerate(texts), (0, texts[0])]]
    assert by_id(got) == by_id(rows)


@pytest.mark.parametrize("paired_bucket", [1, 256])
def test_links_connect_all_near_fingerprints(spark, paired_bucket):
    rnd = random.Random(9)
    values = {rnd.getrandbits(64) for _ in range(60)}
    for _ in range(4):
        values |= {v ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 4))) for v in rnd.sample(sorted(values), 25)}
    names = {v: v for v in values}

    def root(v):
        while names[v] != v:
            v = names[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 3:
                names[root(a)] = root(b)
    prints = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    found = simhash.connected_components(simhash.link_fingerprints(prints, 3, paired_bucket)).collect()
    groups = collections.defaultdict(set)
    for row in found:
        groups[row.component].add(row.node % (1 << 64))
    expected = collections.defaultdict(set)
    for v in values:
        expected[root(v)].add(v)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_repeated_passages(spark):
    rnd = random.Random(3)
    base = ["".join(rnd.choice("abé \n") for _ in range(1500)) for _ in range(3)]
    texts = [None, "", "a" * 401, "b" * 399, "ab " * 300]
    for _ in range(60):
        start, size = rnd.randint(0, 1100), rnd.choice([395, 399, 400, 401, 420, 700])
        around = ["".join(rnd.choice("xyz ") for _ in range(rnd.randint(0, 500))) for _ in range(2)]
        texts.append(around[0] + rnd.choice(base)[start : start + size] + around[1])
    docs = documents(spark, texts)
    data = [(None if i == 3 else i, (t or "").encode()) for i, t in [*enumerate(texts), (0, texts[0])]]
    seen = collections.Counter(t[i : i + 400] for _, t in data for i in range(len(t) - 399))
    expected = []
    for doc_id, text in data:
        gone = {i + k for i in range(len(text) - 399) if seen[text[i : i + 400]] > 1 for k in range(400)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        expected.append((doc_id, len(text), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert by_id(repeated_passages.passage_report(docs).collect()) == by_id(expected)


def test_short_openings_do_not_repeat_in_tables_of_many_partitions(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(20):
        opening = "".join(rnd.choices("abcdefgh ", k=390))
        for partition in (3, 3 + 128):
            rows.append(((partition << 33) + i, opening + "".join(rnd.choices("xyz ", k=600))))
    texts = spark.createDataFrame(rows, "row long, text string")
    assert repeated_passages.repeated_ranges(texts).count() == 0


def test_benchmark_text(spark):
    words = [f"w{i}" for i in range(40)]
    benchmark = spark.createDataFrame(
        [(1, " ".join(words[:15])), (2, "Short ITEM"), (3, None), (4, "!"), (5, " ".join(words[5:30]))],
        "item_id long, text string",
    )
    texts = [None, "", "x " + ", ".join(words[2:13]).upper() + " y", "a short-item!", " ".join(words[:9]), " ".join(words)]
    rows = decontaminate.find_benchmark_text(documents(spark, texts), benchmark).collect()
    got = {(r.text, r.n_words, r.n_hit, tuple(sorted(r.items))) for r in rows}
    assert got == {
        (None, 0, 0, ()),
        ("", 0, 0, ()),
        (texts[2], 13, 11, ("1",)),
        (texts[3], 3, 2, ("2",)),
        (texts[4], 9, 0, ()),
        (texts[5], 40, 30, ("1", "5")),
    }


def kneser_ney(learned, gram):
    """Probability of a byte string's last byte after the others, straight from the definition."""
    if not gram:
        return 1 / 256
    counts = collections.Counter(learned)
    for _ in range(language_model.ORDER - len(gram)):
        counts = collections.Counter(g[1:] for g in counts)
    seen = [max(sum(n == k for n in counts.values()), 1) for k in range(1, 5)]
    share = seen[0] / (seen[0] + 2 * seen[1])
    less = [0] + [min(max(k - (k + 1) * share * seen[k] / seen[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
    context = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
    lower = kneser_ney(learned, gram[1:])
    if not context:
        return lower
    own = counts[gram] - less[min(counts[gram], 3)]
    return (own + lower * sum(less[min(n, 3)] for n in context)) / sum(context)


def test_perplexity_matches_the_definition(spark):
    order = language_model.ORDER
    texts = ["the cat sat", "the hat", "thé cat", "a cat at the mat", "zzz", "", None, "the cat sat"]
    rows = [(i, t, i % 2 == 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, text string, learn boolean").repartition(3)

    def grams(text):
        padded = b"\n" * (order - 1) + (text or "").encode()
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    learned = [g for _, t, learn in rows if learn for g in grams(t)]
    for row in language_model.score_documents(docs).collect():
        logs = [np.log(kneser_ney(learned, g)) for g in grams(row.text)]
        assert row.perplexity == (pytest.approx(np.exp(-np.mean(logs))) if logs else None)


def test_language_model_tells_noise_from_text(spark):
    rnd = random.Random(4)
    common = ["the", "river", "runs", "under", "an", "old", "bridge", "near", "town"]
    good = [" ".join(rnd.choices(common, k=60)) for _ in range(80)]
    noise = ["".join(rnd.choices("#$%zqxQZ|", k=300)) for _ in range(10)]
    docs = documents(spark, good + noise + [None, ""])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 80, 2)], "doc_id long, quality int, toxic int")
    rows = language_model.classify_quality(docs, labels).collect()
    assert len(rows) == 93
    assert all(r.kept == (r.text in good) for r in rows)


def test_a_few_insults_in_a_long_text_are_found(spark):
    rnd = random.Random(8)
    common = ["the", "river", "runs", "under", "an", "old", "bridge", "near", "town"]
    good = [" ".join(rnd.choices(common, k=600)) for _ in range(80)]
    rude = [text[:1500] + "you idiot " + text[1500:] for text in good[1:20:2]]  # made up for the test
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 80, 2)], "doc_id long, quality int, toxic int")
    rows = language_model.classify_quality(documents(spark, good + rude), labels).collect()
    assert all(r.perplexity <= r.threshold for r in rows)
    assert all(r.kept == (r.text in good) for r in rows)


def test_empty_tables(spark, ranks_path):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.judge_quality(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert repeated_passages.passage_report(docs).count() == 0
    assert decontaminate.contamination_report(docs, benchmark).count() == 0
    assert language_model.classify_quality(docs, labels).count() == 0
    assert byte_bpe.token_digests(docs, ranks_path).count() == 0
