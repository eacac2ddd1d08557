"""Token counts, importance resampling and spelling variants against plain versions.

All texts in this file are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clinrisk.llm import importance, queries, spelling, token_counts

DOCS = "doc_id long, text string, id long, word string, n int, rank string, score string"


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, -1, "x", 0, "x", "x") for i, t in texts], DOCS).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# --- token counts -----------------------------------------------------------------------

def test_token_counts_equal_the_tokenizers_library(spark):
    rng = random.Random(5)
    letters = ["a", "b", "th", "er", "The", " ", "  ", "\n", "\t", "\x85", "é", "中", "🙂", "1", "'s", "'", "<|endoftext|>", "<|", "�"]
    texts = [(i, "".join(rng.choice(letters) for _ in range(rng.randrange(80)))) for i in range(300)]
    texts += [(900, None), (901, ""), (902, "a" * 200_000), (903, "ab " * 100_000), (904, "one"), (904, "one"), (905, "<|endoftext|>" * 3)]
    path = queries.vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = token_counts.count_tokens(table(spark, texts), path, limit=30)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts]
    assert sorted(map(tuple, found.collect())) == sorted((*e, e[2] > 30) for e in expected)
    assert token_counts.count_tokens(table(spark, []), path, 1).count() == 0


def test_long_texts_are_cut_alike(monkeypatch):
    counts = token_counts.merger(queries.vocabulary("byte_bpe_50k.json"))
    text = "Some words, 12 of them;\n\n and <|endoftext|> signs. " * 50
    whole = counts.count(text)
    monkeypatch.setattr(token_counts, "LONG_TEXT", 10)
    assert counts.count(text) == whole


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.PairMerger(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


# --- importance resampling --------------------------------------------------------------

def plain_features(text, sizes):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return words, [" ".join(words[i : i + k]) for k in range(sizes[0], sizes[1] + 1) for i in range(len(words) - k + 1)]


def plain_resample(docs, target, percent, sizes, buckets, least, seed):
    def hashed(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in plain_features(t, sizes)[1])

    s, t = hashed(x for _, x in docs), hashed(target)
    total_s, total_t = sum(s.values()), sum(t.values())
    rows = []
    for i, text in docs:
        words, features = plain_features(text, sizes)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
                     for b in (zlib.crc32(f.encode()) % buckets for f in features))
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    pool = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(pool[: percent * len(pool) // 100], 1):
        row[4] = place
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("sizes", [(1, 1), (1, 3), (2, 2)])
def test_resampling_equals_the_plain_version(spark, sizes):
    rng = random.Random(7)
    pool = ["alpha", "Beta", "gamma", "été", "x1", "中", "a-b", "delta", "\x00", "Ünit", "end."]
    docs = [(i, " ".join(rng.choice(pool) for _ in range(rng.randrange(60)))) for i in range(200)]
    docs += [(900, None), (901, ""), (902, " .,\x00 "), (903, docs[0][1]), (904, "word " * 50_000)]
    target = ["alpha alpha gamma", None, "x1 delta"]
    found = importance.resample(table(spark, docs), table(spark, enumerate(target)), 10, sizes=sizes, buckets=97, least_words=5, seed=3)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain_resample(docs, target, 10, sizes, 97, 5, 3)


def test_resampling_takes_empty_tables_and_repeated_rows(spark):
    docs = [(1, "one two three"), (1, "one two three"), (2, "four")]
    found = importance.resample(table(spark, docs), table(spark, []), 100, least_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3]
    assert importance.resample(table(spark, []), table(spark, docs), 10).count() == 0


def test_slices_keep_every_text(spark, monkeypatch):
    monkeypatch.setattr("clinrisk.llm.arrow_words.SLICE_BYTES", 40)
    docs = [(i, f"wörd number {i} é" * (i % 5)) for i in range(50)]
    import pyarrow as pa

    from clinrisk.llm.arrow_words import text_slices
    batch = pa.record_batch({"id": [i for i, _ in docs], "text": [t for _, t in docs]})
    counts = np.concatenate([importance.hashed_ngrams(part.column(1), (1, 1), 100)[2] for part in text_slices(batch, 1)])
    assert counts.tolist() == [len(plain_features(t, (1, 1))[0]) for _, t in docs]


# --- spelling variants ------------------------------------------------------------------

def edit_apart(a, b):
    """Exactly one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_variants(counts, times):
    near = {w: [v for v in counts if edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w) or "", root(w), n, len(near[w]), counts.get(form.get(w), 0)) for w, n in counts.items())


@pytest.mark.parametrize("frequent", [2, 50])
def test_variants_equal_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    rng = random.Random(11)
    counts = {}
    for _ in range(250):
        word = "".join(rng.choice(["an", "ana", "men", "te", "ción", "th", "é", "er"]) for _ in range(rng.randrange(3, 7)))
        for n in (5000, 400, 20, 1):
            if len(word) >= 4:
                counts.setdefault(word, n + rng.randrange(3))
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + "n" + word[at:], word[:at] + "ß" + word[at + 1:]])
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = spelling.group_variants(words, times=10)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect())
    expected = plain_variants(counts, 10)
    assert rows == expected
    assert any(root != form and form for _, form, root, *_ in expected)


def test_corpus_variants_count_latin_words_only(spark):
    texts = [(1, "Spelling spelling SPELLING-speling " * 10), (2, None), (3, ""), (4, "spellinG1spelink"), (5, "ÀÉcole élève中élèvez"),
             (6, "speling"), (6, "speling")]
    found = {r.word: (r.form, r.n) for r in spelling.corpus_variants(table(spark, texts), least_chars=5, least_count=2, times=2).collect()}
    assert found == {"spelling": (None, 31), "speling": ("spelling", 12)}
    assert spelling.corpus_variants(table(spark, []), 5).count() == 0
