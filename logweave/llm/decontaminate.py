"""Find benchmark passages in documents by winnowed fingerprints, with DataFrame functions alone.

Of every SPAN consecutive words, the GRAM-word string with the smallest hash is a fingerprint.
Any SPAN words that a document shares with an item give both the same fingerprint, so joining
fingerprints misses no shared span. Each fingerprint of a document carries the hashes of the
spans around it, which extend a hit to whole spans without reading the text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import staged

SPAN, GRAM = 10, 4
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Word positions take the low bits of a packed fingerprint.
_POSITION = (1 << 28) - 1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z as a-z; none for a null text."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), SEPARATORS), "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, also where `use` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def _numbers(last: Column) -> Column:
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _joined(values: Column, gap: int, join: Callable[[Column, Column], Column]) -> Column:
    """`join` of each element with the one `gap` places on."""
    def both(v: Column) -> Column:
        rest = F.greatest(F.size(v) - gap, F.lit(0))
        return F.zip_with(F.slice(v, 1, rest), F.slice(v, gap + 1, rest), join)

    return once(values, both)


def gram_hashes(words: Column, gram: int) -> Column:
    """Hash of every `gram` consecutive words."""
    single = F.transform(words, lambda word: F.xxhash64(word))
    if gram != GRAM:
        return once(single, lambda one: F.transform(
            _numbers(F.size(one) - gram), lambda i: F.xxhash64(*[one[i + k] for k in range(gram)])))
    for gap in (1, 2):
        single = _joined(single, gap, lambda a, b: F.xxhash64(a, b))
    return single


def fingerprints(words: Column, gram: int, span: int) -> Column:
    """Fingerprints of a text: mark (hash), position of the first word, and the hashes of the spans
    that start from span - gram words before it up to it, null where the text has no such span."""
    width = span - gram + 1

    def of_grams(grams: Column) -> Column:
        # Position below, hash above, so that the smallest value tells both.
        lowest, size = F.transform(grams, lambda g, i: g.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(i.cast("long"))), 1
        while size < width:
            gap = min(size, width - size)
            lowest = _joined(lowest, gap, lambda a, b: F.least(a, b))
            size += gap
        spans = grams
        for _ in range(0, span - gram, 3):
            spans = _joined(spans, 3, lambda a, b: F.xxhash64(a, b))
        return once(spans, lambda s: F.transform(F.array_distinct(lowest), lambda packed: once(
            packed.bitwiseAND(F.lit(_POSITION)).cast("int"), lambda at: F.struct(
                packed.bitwiseAND(F.lit(~_POSITION)).alias("mark"), at.alias("position"),
                F.array(*[F.when(at >= back, F.get(s, at - back)) for back in range(width)]).alias("spans")))))

    return once(once(words, lambda w: gram_hashes(w, gram)), of_grams)


def _schemes(items: DataFrame) -> list[tuple[int, int]]:
    """The (gram, span) pairs in use: items shorter than SPAN words are a gram as a whole."""
    short = items.select(F.size("words").alias("n")).where(f"n between 1 and {SPAN - 1}").distinct().collect()
    return [(GRAM, SPAN), *sorted((r.n, r.n) for r in short)]


def _fingerprinted(rows: DataFrame, key: str, scheme: tuple[int, int]) -> DataFrame:
    """`key` and each fingerprint of the `words` of every row."""
    return rows.select(key, F.inline(once(F.col("words"), lambda words: fingerprints(words, *scheme))))


def _spans(fingerprint: DataFrame, *keep: str) -> DataFrame:
    """One row per span around each fingerprint: how far before it the span starts, and its hash."""
    return fingerprint.select(*keep, "mark", F.posexplode("spans").alias("back", "whole")).where("whole is not null")


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, items and contaminated for every row of `documents` (doc_id, text).

    A word is hit if it lies in SPAN consecutive words that an item of `benchmark` (item_id, text)
    also has; an item of fewer words counts as a whole. `items` lists the ids found, sorted as
    strings. Null texts have no words; items without an id or words are left out. Rows that
    share a doc_id also share their hits.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("words"))
    worded = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    found = None
    for number, scheme in enumerate(_schemes(items)):
        own = items.where(F.size("words") == scheme[1] if number else F.size("words") >= SPAN)
        passages = _spans(_fingerprinted(own, "item_id", scheme), "item_id").groupBy("mark", "back", "whole").agg(
            F.collect_set("item_id").alias("items"))
        passages = staged(passages.groupBy("mark").agg(F.collect_list(F.struct("back", "whole", "items")).alias("known")), "benchmark_passages")
        near = _fingerprinted(worded, "doc_id", scheme).join(passages, "mark").select("doc_id", "position", "spans", F.inline("known"))
        hits = near.where(F.get("spans", F.col("back")) == F.col("whole")).select(
            "doc_id", (F.col("position") - F.col("back")).alias("start"), F.lit(scheme[1]).alias("span"), "items")
        found = hits if found is None else found.union(hits)
    covered = F.flatten(F.transform("_places", lambda p: F.sequence(p["start"], p["start"] + p["span"] - 1)))
    hits = found.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_set(F.struct("start", "span")).alias("_places"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hits = staged(hits.select("_doc", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items"), "benchmark_hits")
    count = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), SEPARATORS), "")).cast("long")
    counted = documents.select("doc_id", count.alias("n_words"))
    # Both sides are small numbers by document, shuffled alike at every size.
    joined = counted.join(hits.hint("merge"), counted.doc_id.eqNullSafe(hits._doc), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return joined.select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                         (n_hit > 0).alias("contaminated"))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, number and digest of the benchmark items found in it."""
    return find_contamination(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
