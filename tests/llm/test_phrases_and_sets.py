"""Set joins, spelling variants and collocations against brute-force versions on made-up rows."""

import collections
import random
import re

from eventlake.llm.simhash import link_fingerprints
from eventlake.llm import collocations, jaccard_join, spelling_variants
from tests.llm.test_texts import DOCS, documents, odd_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near_copies(rnd, n):
    """Texts of made-up words, each followed by copies with a few words changed."""
    texts = []
    for _ in range(n):
        words = [rnd.choice("ab") + str(rnd.randint(0, 300)) for _ in range(rnd.randint(3, 400))]
        texts.append(" ".join(words))
        for _ in range(rnd.randint(0, 4)):
            words = [w if rnd.random() > 0.02 else "X" + w for w in words]
            texts.append("\n".join(words))
    return texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_similar_documents(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 5)  # so that small tiles are cut as well
    rnd = random.Random(11)
    common = " ".join(f"shared{i}" for i in range(30))
    texts = [*odd_texts(), *near_copies(rnd, 25), *[f"{common} own{i} {i}" for i in range(25)], *[f"{common} {i}" for i in range(3)]]
    sets = [shingles(t) for t in texts]
    names = list(range(len(texts)))

    def root(i):
        while names[i] != i:
            i = names[i]
        return i

    for a in names:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                names[high] = low
    docs = documents(spark, texts).withColumnsRenamed({"lang": "set", "source": "n"})
    got = jaccard_join.similar_documents(docs).collect()
    groups = collections.defaultdict(list)
    for i in range(len(texts)):
        groups[root(i)].append(i)
    smallest = {i: min((j for j in g if j != 3), default=None) for g in groups.values() for i in g}
    rows = [(None if i == 3 else i, len(sets[i]), smallest[i]) for i in [*range(len(texts)), 0]]
    key = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted(map(key, got)) == sorted(map(key, rows))


def test_similar_documents_of_an_empty_table(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], DOCS)).collect() == []


def test_spelling_groups(spark):
    rnd = random.Random(12)
    words = ["".join(rnd.choice("abÀéÿ") for _ in range(rnd.randint(5, 9))) for _ in range(700)]
    rows = [w for w in words for _ in range(rnd.choice([1, 2, 3, 20, 30, 400]))] + ["a" * 3000, "a" * 2999] * 2
    rows += ["édition"] * 2 + ["edition"] * 20 + ["editions"] * 200
    n = {w: c for w, c in collections.Counter(rows).items() if len(w) >= 7 and c >= 2}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
        return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])

    expected, forms = [], {}
    for word in n:
        around = [v for v in n if abs(len(v) - len(word)) < 2 and near(word, v)]
        best = min(around, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 10 * n[word]:
            forms[word] = best
        expected.append([word, forms.get(word), word, n[word], len(around), n[best] if word in forms else None])
    for row in expected:
        while row[2] in forms:
            row[2] = forms[row[2]]
    assert any(forms.get(f) for f in forms.values())
    table = spark.createDataFrame([(w, 1) for w in [*rows, None]], "word string, n int").repartition(3)
    got = [list(r) for r in spelling_variants.group_spellings(table).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])
    assert spelling_variants.group_spellings(table.limit(0)).collect() == []


def test_document_words(spark):
    docs = spark.createDataFrame([(1, "Été: don't_MIX ×2 漢字ab"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling_variants.document_words(docs).collect()] == [
        (1, w) for w in ["Été", "don", "t", "mix", "×", "ab"]
    ]


def collocations_of(rows, least, top):
    """lang, rank, phrase, a, l, r, n and score by counting every phrase."""
    found, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        parts = {q[i : i + k] for q, b in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= often[q[i : i + k]]}
        scored = []
        for phrase, a in often.items():
            if phrase not in parts:
                cuts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
                left, right = min(cuts, key=lambda c: 1000 * a * total[lang] // (c[0] * c[1]))
                score = 1000 * a * total[lang] // (left * right)
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return result


def test_collocations(spark, monkeypatch):
    monkeypatch.setattr(collocations, "LEAST_COUNT", 3)
    monkeypatch.setattr(collocations, "TOP", 60)
    rnd = random.Random(13)
    phrases = ["New York", "a b c d e f g", "b c", "é x é x é x", "one", "two", "three,", "of the\tthe", "ok!\n", "x\x0by"]
    texts = [" ".join(rnd.choice(phrases) for _ in range(rnd.randint(0, 40))) for _ in range(60)]
    rows = [(rnd.choice(["en", "fr", None, "und"]), t) for t in [*texts, *odd_texts()]]
    docs = spark.createDataFrame([(*r, 5, "") for r in rows], "lang string, text string, n int, word string").repartition(3)
    got = [tuple(r) for r in collocations.find_collocations(docs).collect()]
    assert sorted(got) == sorted(collocations_of(rows, 3, 60))
    assert collocations.find_collocations(docs.limit(0)).collect() == []


def test_fingerprint_keys_are_not_gathered_to_be_broadcast(spark):
    prints = spark.createDataFrame([(0,), (1,), (1 << 40,)], "fingerprint long")
    links = link_fingerprints(prints)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert {frozenset(row) for row in links.collect()} >= {frozenset((0, 1))}
