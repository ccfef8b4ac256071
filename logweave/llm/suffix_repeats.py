"""Remove repeated byte strings across a collection, exact to the byte.

A byte goes if some `length`-byte string that covers it also starts earlier in the collection.
Suffixes are compared by polynomial prefix hashes, never byte by byte:

1. Every `length`-byte window has an anchor: its `GRAM`-byte string with the smallest hash.
   Windows that share an anchor form a chunk, and equal windows have equal anchors. Only one
   suffix per anchor, about one in 35 bytes, goes into the global comparison. Chunks that are
   equal as a whole are settled there.
2. Chunks that share an anchor but differ hold the ends of common extensions. Only for these,
   every suffix is compared by the hash of its first `length` bytes.

Each step settles repeats inside a task before it shuffles (see `repeats`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.hashing import BYTE_CODES, SpanHasher, mix, text_blocks
from logweave.llm.repeats import (
    document_key,
    gathered,
    later_occurrences,
    later_than_first,
    packed,
    spans_by_document,
    table,
    text_mark,
    unpacked,
    without_spans,
)
from logweave.llm.staging import staged

LENGTH = 100
GRAM = 40
LATER, DIFFERS, OPEN, SHARED = range(4)
CHUNKS = "state byte, anchor long, chunk long, doc long, at long, length int"
SETTLED = "state byte, doc long, at long, length int"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchored_chunks(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Chunks of all texts of a block: anchor hash, chunk hash, text number, start in the text, byte length."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int32))
    hasher = SpanHasher(BYTE_CODES[data])
    gram = min(GRAM, length)
    grams = hasher.runs(gram)
    # The leftmost smallest hash of a window: hash bits above, position below.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_min(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Only windows inside one text count.
    valid = np.ones(len(anchor), bool)
    for end in ends[1:-1]:
        valid[max(0, end - length + 1) : end] = False
    change = np.ones(len(anchor) + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])
    cuts = np.flatnonzero(change)
    first, last = cuts[:-1], cuts[1:] - 1
    first, last = first[valid[first]], last[valid[first]]
    text = np.searchsorted(ends, first, "right") - 1
    size = last - first + length
    return grams[anchor[first]], hasher.spans(first, first + size), text, first - ends[text], size.astype(np.int32)


def _batch_chunks(batch: pa.RecordBatch, length: int):
    doc, mark = (batch.column(c).to_numpy() for c in ("doc", "mark"))
    for block in text_blocks(batch.column("text")):
        anchor, chunk, text, start, size = anchored_chunks(block.data, block.ends, length)
        text = text + block.first
        yield anchor, chunk, doc[text], mark[text] + start, size


def _states(anchor: np.ndarray, chunk: np.ndarray, doc: np.ndarray, at: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """LATER for chunks that occur earlier as a whole, DIFFERS for others whose anchor has several chunks, else OPEN."""
    both = anchor ^ mix(chunk)
    state = np.where(later_than_first(both, doc, at), LATER, OPEN).astype(np.int8)
    order = np.argsort(anchor, kind="stable")
    a, b = anchor[order], both[order]
    starts = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])) if len(a) else np.zeros(0, np.int64)
    if len(starts):
        differs = (np.minimum.reduceat(b, starts) != np.maximum.reduceat(b, starts)) | (
            np.logical_or.reduceat(shared[order], starts) & (np.diff(np.append(starts, len(a))) > 1))
        several = np.zeros(len(a), bool)
        several[order] = np.repeat(differs, np.diff(np.append(starts, len(a))))
        state[several & (state == OPEN)] = DIFFERS
    return state


def _settled_chunks(documents: DataFrame, length: int) -> DataFrame:
    def settle_own(batches):
        for anchor, chunk, doc, at, size in gathered(c for b in batches for c in _batch_chunks(b, length)):
            state = _states(anchor, chunk, doc, at, np.zeros(len(anchor), bool))
            spread = mix(doc.view(np.uint64) + at.view(np.uint64))
            # What is settled needs no more comparing, only spreading over the tasks.
            route = np.where(state == OPEN, anchor, spread)
            others = np.where(state == OPEN, chunk, np.uint64(0))
            # One chunk of each anchor with several goes on, to meet those of other tasks.
            rows = np.flatnonzero(state == DIFFERS)
            envoy = rows[np.unique(anchor[rows], return_index=True)[1]]
            yield _chunk_table(state, route, others, doc, at, size)
            if len(envoy):
                yield _chunk_table(np.full(len(envoy), SHARED, np.int8),
                                   *(c[envoy] for c in (anchor, chunk, doc, at, size)))

    def settle_all(batches):
        names = ("state", "anchor", "chunk", "doc", "at", "length")
        parts = (tuple(b.column(c).to_numpy() for c in names) for b in batches)
        for state, anchor, chunk, doc, at, size in gathered(parts, 1 << 62):
            done = state < OPEN
            yield table("state doc at length", state[done], doc[done], at[done], size[done])
            rest = np.flatnonzero(~done)
            found = _states(anchor[rest].view(np.uint64), chunk[rest].view(np.uint64), doc[rest], at[rest],
                            state[rest] == SHARED)
            keep = found != OPEN
            rest = rest[keep]
            yield table("state doc at length", found[keep], doc[rest], at[rest], size[rest])

    return documents.mapInArrow(settle_own, CHUNKS).repartition("anchor").mapInArrow(settle_all, SETTLED)


def _chunk_table(state, anchor, chunk, doc, at, size) -> pa.RecordBatch:
    return table("state anchor chunk doc at length", state, anchor.view(np.int64),
                 chunk.view(np.int64), doc, at, size)


def _suffix_spans(length: int):
    """Every suffix start in the listed chunks of each text, keyed by the hash of its first `length` bytes."""

    def spans(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        doc, mark = (batch.column(c).to_numpy() for c in ("doc", "mark"))
        chunks = batch.column("spans")
        offsets, fields = chunks.offsets.to_numpy(), chunks.values
        at, size = fields.field("at").to_numpy(), fields.field("length").to_numpy()
        texts = pa.array(unpacked(batch.column("packed")), pa.large_binary())
        for block in text_blocks(texts):
            hasher = SpanHasher(BYTE_CODES[block.data])
            a, b = offsets[block.first], offsets[block.last]
            text = np.repeat(np.arange(block.first, block.last), np.diff(offsets[block.first : block.last + 1]))
            start, count = at[a:b] - mark[text], size[a:b] - length + 1
            own = (start >= 0) & (start < 1 << 40)
            text, start, count = text[own], start[own], count[own]
            each = np.repeat(np.arange(len(count)), count)
            inner = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            text, start = text[each], start[each] + inner
            pairs = np.unique(np.stack([text, start]), axis=1) if len(text) else np.zeros((2, 0), np.int64)
            text, start = pairs
            begin = block.ends[text - block.first] + start
            yield (hasher.spans(begin, begin + length), doc[text], mark[text] + start,
                   np.full(len(text), length, np.int32))

    return spans


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row of `documents` (doc_id, text and any others): its other columns as `row`, `kept` (the
    text's remaining bytes), n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256.

    A null text is empty. Null ids sort last. Rows that repeat both id and text have one place
    in the order, so none of them removes the other. Texts shorter than `length` stay whole.
    """
    texts = documents.select(document_key().alias("doc"), text_mark().alias("mark"), "text")
    chunks = staged(_settled_chunks(texts, length), "repeated_chunks")
    whole = chunks.where(F.col("state") == LATER).select("doc", "at", "length")
    differing = spans_by_document(chunks.where(F.col("state") == DIFFERS).select("doc", "at", "length"))
    small = packed(documents)
    partly = later_occurrences(small.select("doc", "mark", "packed").join(differing.hint("merge"), "doc"), _suffix_spans(length))
    spans = whole.unionByName(staged(partly, "repeated_suffixes"))
    return without_spans(small, spans_by_document(spans))


def repeat_digest(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document, how much of its text repeats earlier text, and the digest of what remains."""
    return remove_repeats(documents.select("doc_id", "text"), length).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
