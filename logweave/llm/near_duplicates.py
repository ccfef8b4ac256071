"""Group near-duplicate documents by the overlap of their shingles, runs of a few words.

Signatures of SYMBOLS min-hashes estimate the overlap. A signature is cut into chunks of CHUNK
symbols. By the pigeonhole principle, two signatures that differ in at most
2 * SYMBOLS / CHUNK - 1 symbols agree in some chunk but for one symbol, so each chunk is indexed
once per left-out symbol, and such pairs always share an index key. Candidate links are confirmed
on the full shingle sets.

Documents with equal sets, told by a 128-bit digest of all their shingles, are one class from the start. In an index bucket, members are compared
with a pivot: first with the member that meets most others, then with pivots drawn from other
components. That joins most of each group cheaply. The members of buckets that still span several
components are then joined exactly: two linked sets always share one of their rarest shingles, so
only members of different components that do are compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.hashing import SpanHasher, mix, text_blocks, words_of
from logweave.llm.quality import summed
from logweave.llm.repeats import table
from logweave.llm.staging import staged

SIMILARITY = 80
SHINGLE_WORDS = 5
SYMBOLS, CHUNK = 48, 6
# Rounds of drawn pivots before the exact join. They only save it work.
ROUNDS = 2
# Shingles are counted in 2**COUNT_BITS bins, which order them from rare to common.
COUNT_BITS = 18
_SEEDS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_SLOTS = np.arange(SYMBOLS, dtype=np.uint64)
# Positions in the signature of the symbols that each index key joins.
_KEYS = np.array([[c + i for i in range(CHUNK) if i != left_out]
                  for c in range(0, SYMBOLS, CHUNK) for left_out in range(CHUNK)])


def shingle_sets(batch: pa.RecordBatch, length: int):
    """Yield (row, sorted distinct shingle hashes) for each text of a batch."""
    for block in text_blocks(batch.column("text")):
        words = words_of(block)
        hasher = SpanHasher(words.hashes)
        runs = hasher.runs(length)
        for r in range(block.last - block.first):
            a, b = words.bounds[r], words.bounds[r + 1]
            yield block.first + r, np.unique(runs[a : b + 1 - length] if b - a >= length else hasher.spans(np.arange(a, min(a + 1, b)), b))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of a set under each of SYMBOLS hash functions."""
    low = np.full(SYMBOLS, 0xFFFFFFFFFFFFFFFF, np.uint64)
    for part in range(0, len(shingles), 2048):
        hashed = (shingles[part : part + 2048, None] ^ _SEEDS) * np.uint64(0xBF58476D1CE4E5B9)
        np.minimum(low, (hashed ^ (hashed >> np.uint64(32))).min(axis=0), out=low)
    return low


def index_keys(low: np.ndarray) -> np.ndarray:
    parts = mix(low + _SLOTS)[_KEYS]
    return mix(parts.sum(axis=1, dtype=np.uint64) + np.arange(len(_KEYS), dtype=np.uint64))


def _described(length: int):
    def rows(batches):
        for batch in batches:
            shingles, sets, keys = [], [], []
            for _, found in shingle_sets(batch, length):
                shingles.append(len(found))
                sets.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(index_keys(signature(found)).view(np.int64) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shingles, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "keys"])

    return rows


def _full_sets(length: int):
    def rows(batches):
        for batch in batches:
            sets = [mix(found).view(np.int64) for _, found in shingle_sets(batch, length)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["member", "shingles"])

    return rows


def _overlap(batches):
    for batch in batches:
        a, b = batch.column("a_set"), batch.column("b_set")
        (i, x), (j, y) = ((c.offsets.to_numpy(), c.values.to_numpy()) for c in (a, b))
        linked = np.zeros(len(a), bool)
        for r in range(len(a)):
            left, right = x[i[r] : i[r + 1]], y[j[r] : j[r + 1]]
            if 100 * min(len(left), len(right)) >= SIMILARITY * max(len(left), len(right)):
                both = len(np.intersect1d(left, right, assume_unique=True))
                linked[r] = 100 * both >= SIMILARITY * (len(left) + len(right) - both)
        yield table("a b", *(batch.column(c).to_numpy()[linked] for c in ("a", "b")))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left = sets.toDF("a", "a_set")
    right = sets.toDF("b", "b_set")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set").mapInArrow(_overlap, "a long, b long")


def connected(links: DataFrame, name: str = "components") -> DataFrame:
    """(member, component): the smallest member reachable over `links` (a, b), for every linked member.

    Alternates two steps until nothing changes: hang each node's larger neighbours under its
    smallest one, then its smaller neighbours. The number of rounds grows with the logarithm of
    the longest chain, and links only ever shrink to stars.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = _digest(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = staged(large, name)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        small = staged(small.select("e.*").where("a != b").distinct(), name)
        now = _digest(small)
        if now == before:
            return small.select(F.col("a").alias("member"), F.col("b").alias("component"))
        edges, before = small, now


def _digest(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _pivot_pairs(buckets: DataFrame, order: F.Column) -> DataFrame:
    """Each bucket member with the bucket's pivot, the member largest under `order`."""
    pivot = buckets.groupBy("key").agg(F.max(F.struct(order.alias("rank"), "member")).alias("pivot"))
    pairs = buckets.join(pivot, "key").select("member", F.col("pivot.member").alias("pivot")).where("member != pivot")
    return pairs.select(F.greatest("member", "pivot").alias("a"), F.least("member", "pivot").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `documents` (doc_id, text).

    Links join documents whose distinct shingles of `shingle_words` words overlap by at least 80 in 100;
    component_id is the smallest doc_id reachable over links. A shorter text is one
    shingle. Texts without words have an empty set and are linked with nothing; so are null ids,
    which form their own component and are kept. Rows that repeat an id share its component.
    """
    described = staged(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _described(shingle_words), "doc_id long, n_shingles long, digest binary, keys array<long>"), "signatures")
    known = described.where("doc_id is not null and n_shingles > 0")
    # Equal sets form a class under its smallest id.
    classes = known.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("member"), F.count(F.lit(1)).alias("size"),
                                                          F.min("keys").alias("keys"))
    entries = classes.select("member", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = staged(entries.join(shared, "key"), "buckets")
    members = buckets.groupBy("member").agg(F.sum("size").alias("degree"))
    sets = staged(documents.select(F.col("doc_id").cast("long"), "text").join(
        members.select(F.col("member").alias("doc_id")).hint("merge"), "doc_id", "left_semi").mapInArrow(
            _full_sets(shingle_words), "member long, shingles array<long>").dropDuplicates(["member"]), "shingle_sets")
    found = connected(staged(_confirmed(_pivot_pairs(buckets.join(members, "member"), F.col("degree")), sets), "links"))
    for seed in range(ROUNDS):
        found = _joined(found, _across(_open_buckets(buckets, found), seed), sets)
    found = _joined(found, _rare_pairs(_open_buckets(buckets, found), sets), sets)
    copies = known.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("member")).join(found, "member", "left")
    groups = copies.select("digest", "n_shingles", F.coalesce("component", "member").alias("component_id"))
    out = described.join(groups, ["digest", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _open_buckets(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """Members and components of the buckets that span several components."""
    labelled = buckets.join(found, "member", "left").withColumn("component", F.coalesce("component", "member"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return staged(labelled.join(mixed.select("key"), "key").select("key", "member", "component"), "open_buckets")


def _joined(found: DataFrame, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Components after the linked ones of `pairs` are added."""
    more = staged(_confirmed(pairs, sets), "links")
    if more.isEmpty():
        return found
    # Components so far are stars, which new links join.
    return connected(found.select(F.col("member").alias("a"), F.col("component").alias("b")).union(more))


def _across(buckets: DataFrame, seed: int) -> DataFrame:
    """Each bucket member with a pivot of another component; a seeded hash draws both."""
    rank = F.struct(F.xxhash64("member", F.lit(seed)), "member")
    drawn = buckets.groupBy("key", "component").agg(F.max(rank).alias("drawn"))
    place = F.struct(F.xxhash64("component", F.lit(seed)), "component", "drawn")
    ends = drawn.groupBy("key").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    other = F.when(F.col("component") == F.col("low.component"), F.col("high.drawn.member")).otherwise(F.col("low.drawn.member"))
    pairs = buckets.join(ends, "key").select("member", other.alias("pivot"))
    return pairs.select(F.greatest("member", "pivot").alias("a"), F.least("member", "pivot").alias("b")).distinct()


def _bins(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _bin_counts(batch: pa.RecordBatch) -> np.ndarray:
    return np.bincount(_bins(batch.column("shingles").flatten().to_numpy()), minlength=1 << COUNT_BITS).astype(float)


def _rarest(counts: np.ndarray):
    """The shingles of each set, from the rarest on, of which a linked set of its size or less must share one."""

    def rows(batches):
        for batch in batches:
            lists = batch.column("shingles")
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            parts = [np.zeros(0, np.int64)]
            for r in range(len(lists)):
                own = values[ends[r] : ends[r + 1]]
                parts.append(own[np.lexsort((own, counts[_bins(own)]))[: len(own) + 1 + -SIMILARITY * len(own) // 100]])
            taken = np.array([len(p) for p in parts[1:]], np.int64)
            at = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
            yield table("shingle at size member component", np.concatenate(parts), at, np.repeat(np.diff(ends), taken).astype(np.int64),
                        *(np.repeat(batch.column(c).to_numpy(), taken) for c in ("member", "component")))

    return rows


def _rare_pairs(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Every pair of bucket members in different components that can be linked by the shingles they share.

    Linked sets of a and b shingles share at least `least(a, b)`. With all shingles in one order,
    their first common one therefore has that many places from it to the end of either set.
    """

    def least(a, b):
        return F.ceil(SIMILARITY * (a + b) / F.lit(100 + SIMILARITY))

    known = sets.join(buckets.select("member", "component").distinct(), "member")
    counts = summed(known.select("shingles"), _bin_counts)
    counts = np.zeros(1 << COUNT_BITS) if counts is None else counts
    rare = staged(known.mapInArrow(_rarest(counts.astype(np.int64)), "shingle long, at long, size long, member long, component long"),
                  "rare_shingles")
    # One side of each pair lies outside the shingle's largest component, so that members of one
    # large component never meet each other.
    held = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = held.groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("top"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rare = staged(rare.join(largest.select("shingle", F.col("top.component").alias("largest")), "shingle"), "shared_shingles")
    # The smaller set of a pair must hold the shingle even earlier; `smaller` says which side that is.
    early = F.col("at") + least(F.col("size"), F.col("size")) <= F.col("size")
    sides = [rare.withColumn("smaller", F.explode(F.when(early, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(larger)))))
             for larger in (0, 1)]
    x, y = sides[0].where("component != largest").alias("x"), sides[1].alias("y")
    shared = least(F.col("x.size"), F.col("y.size"))
    fits = F.when(F.col("x.smaller") == 1, F.col("x.size") <= F.col("y.size")).otherwise(F.col("x.size") >= F.col("y.size"))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.smaller") == F.col("y.smaller"))
                   & (F.col("x.component") != F.col("y.component")) & fits
                   & (F.col("x.at") + shared <= F.col("x.size")) & (F.col("y.at") + shared <= F.col("y.size")))
    return pairs.select(F.greatest("x.member", "y.member").alias("a"), F.least("x.member", "y.member").alias("b")).distinct()
