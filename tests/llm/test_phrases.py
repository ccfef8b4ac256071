"""Phrases against brute force, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from logweave.llm import phrases

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def expected(rows, min_count, top):
    runs, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(str.maketrans(UPPER, LOWER))):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            runs.update((lang, *w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = {}
    for (lang, *p), a in runs.items():
        if len(p) < 2 or a < min_count:
            continue
        longer = [n for q, n in runs.items() if q[0] == lang and len(q) == 4 and len(p) == 2 and n >= min_count and tuple(p) in (q[1:3], q[2:4])]
        if any(100 * n >= 50 * a for n in longer):
            continue
        cuts = [(10**6 * a * a // (runs[(lang, *p[:k])] * runs[(lang, *p[k:])]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), runs[(lang, *p[:k])], runs[(lang, *p[k:])]))
    return {(lang, i + 1, p.decode(), -a, l, r, words[lang], -s)
            for lang, found in out.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])}


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    words = ["New", "york", "Stock", "exchange", "é", "É", "ß", "the", "of", "日本", "a-b", "x\x00y"]
    out = [(rnd.choice(["en", "en", "de", None, "a\nb"]), "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"])
            for _ in range(rnd.randrange(80)))) for _ in range(60)]
    return out + [("en", None), ("en", ""), ("en", " .,"), ("en", "one two three four five six " * 12), (None, "loop " * 30), *out[:5]]


@pytest.mark.parametrize("chunk_words, group_bytes, top", [(1 << 20, 8 << 20, 2000), (64, 1000, 7)])
def test_phrases_equal_brute_force(spark, rows, monkeypatch, chunk_words, group_bytes, top):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(phrases, "GROUP_BYTES", group_bytes)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, `my col` string")
    got = phrases.collocations(table, min_count=5, top=top).drop("passage").collect()
    want = expected(rows, 5, top)
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_frequent_phrases_lie_in_whole_passages(spark):
    text = "all rights are reserved by the owner. " * 6 + "round round round round round round round"
    table = spark.createDataFrame([("en", text)], "lang string, text string")
    got = {r.phrase: r.passage for r in phrases.collocations(table, min_count=5).collect()}
    assert got["rights are reserved"] == "all rights are reserved by the owner"
    assert got["round round round"] == "round round round"


def test_no_texts_give_no_phrases(spark):
    table = spark.createDataFrame([], "lang string, text string")
    assert not phrases.collocations(table).collect()
