"""Token counts, phrases and ranked search against plain versions that look at every row."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from boxoffice.llm import phrases, search, tokens

DOCS = "doc_id long, lang string, text string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def chatter(spark, words):
    """Invented documents over few words, so that phrases repeat: odd texts, copies, several languages."""
    draw = np.random.default_rng(1)
    vocabulary = ["The", "cat", "sat", "on", "a", "mat", "größe", "x1", "new", "york", "no-one", " nb"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "; "]
    rows = [(None, None, "new york"), (1, "en", None), (2, "en", ""), (3, None, " . \n"), (4, "en", "cat"), (4, "en", "cat")]
    for i in range(5, 90):
        text = "".join(vocabulary[min(int(draw.exponential(3)), 11)] + ends[draw.integers(9)] for _ in range(draw.integers(1, 60)))
        rows.append((i, ("en", "de", None)[i % 3], text))
    rows.append((90, "en", "new york " * 3000))
    return rows


def test_tokens_equal_the_library(spark, words, tokenizer_file):
    texts = [None, "", " \n\t", "It's 12345 o'clock, isn't it?\x0b\x0cYes\x1c\x1d\x85 no", "a<|endoftext|>b <|startoftext|><|STARTOFTEXT|>",
             "é É ́x İstanbul ΣΣ ẞ नि \U0001f600\U0001f44d\U0001f3fd 你好", "x" * 3000, words(20_000, 1), words(300, 2), words(300, 2)]
    library = Tokenizer.from_file(tokenizer_file)
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    got = tokens.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), tokenizer_file).collect()
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.n_bytes == len(text.encode())
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False)), text[:50]
    assert len(got) == len(texts)
    assert tokens.count_tokens(spark.createDataFrame([], DOCS), tokenizer_file).count() == 0


def test_forgotten_words_are_encoded_again(monkeypatch, words, tokenizer_file):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 10)
    text = words(200, 5)
    lengths = tokens.WordLengths(open(tokenizer_file, encoding="utf-8").read(), [text.split()[0].encode()])
    expected = len(Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False))
    assert lengths.count(text.encode()) == lengths.count(text.encode()) == expected


def plain_phrases(rows, least, top):
    counts, totals = Counter(), Counter()
    for _, lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            own = re.findall("[^ \t]+", piece)
            totals[lang] += len(own)
            counts.update((lang, *own[i:i + k]) for k in range(1, 6) for i in range(len(own) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    within = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    out = []
    for p, a in frequent.items():
        if p not in within:
            n = totals[p[0]]
            cuts = [(1000 * a * n // (counts[p[:k + 1]] * counts[(p[0], *p[k + 1:])]), k, counts[p[:k + 1]], counts[(p[0], *p[k + 1:])])
                    for k in range(1, len(p) - 1)]
            score, _, left, right = min(cuts)
            out.append((p[0], -score, -a, " ".join(p[1:]).encode(), left, right, n))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(out):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


@pytest.mark.parametrize("sample", [0.0, 0.1, 1.0])
def test_phrases_equal_a_full_count(spark, chatter, monkeypatch, sample):
    """Whatever the sample misses, the pass after it finds: without a sample nothing is known at first."""
    monkeypatch.setattr(phrases, "_BLOCK", 2000)
    docs = spark.createDataFrame([(*r, 1) for r in chatter], DOCS + ", n int")
    for least, top in ((3, 2000), (10, 7)):
        got = phrases.collocations(docs, least=least, top=top, sample=sample)
        assert sorted(map(tuple, got.collect())) == plain_phrases(chatter, least, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def plain_search(rows, items, top):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    docs = [(i, Counter(terms(t))) for i, _, t in rows]
    docs = [(i, c) for i, c in docs if c]
    n_docs, n_words = len(docs), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    out = []
    for item in dict.fromkeys(i for i, _ in items):
        found = []
        for doc, counts in docs:
            m = 50 + 50 * sum(counts.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in {t for i, text in items if i == item for t in terms(text)} if t in counts)
            if score > 0:
                found.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(found)[:top], 1)]
    return out


def test_search_equals_scoring_every_document(spark, chatter, monkeypatch):
    monkeypatch.setattr(search, "QUERY_TERMS", 10)
    items = [(1, "A new cat sat"), (2, "größe x1 the york"), (3, None), (4, "unknown terms"), (5, "on the mat"), (5, "cat"), (None, "York, no?")]
    docs = spark.createDataFrame([(*r, 1) for r in chatter], DOCS + ", score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for top in (1, 5, 500):
        got = sorted(map(tuple, search.search(docs, asked, top).collect()), key=str)
        assert got == sorted(plain_search(chatter, items, top), key=str)
    assert search.search(docs.limit(0), asked).count() == search.search(docs, asked.limit(0)).count() == 0


def test_bounds_of_pairs_skip_documents():
    """Two rare terms never meet, so documents that hold one of them cannot beat those found before."""
    docs, terms = np.arange(100), np.repeat([0, 1], 50)
    queries = search.Queries(None, np.array([1, 1]), np.array([0]), np.array([1]), [np.array([0])])
    block = search.Block(100, docs, terms, np.full(100, 10), queries)
    looked_at: list[int] = []
    assert len(block.search(queries.pairs[0], 11, looked_at)[0]) == 0 and looked_at == [0]
    assert len(block.search(queries.pairs[0], 10)[0]) == 100
