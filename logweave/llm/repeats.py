"""Find every later occurrence of a repeated span in a whole collection.

A span is named by a 64-bit key. Each task first settles the repeats among its own rows, so a
span that occurs in a third of all documents still sends one row per task to the shuffle, and
no task ever gathers all its occurrences.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.hashing import mix
from logweave.llm.staging import quoted, with_row

# Spans are settled in groups of at most this many rows within a task, to bound its memory.
GROUP_ROWS = 2_000_000
# `at` holds the start of a span in its low bits and a mark of the text above them, which tells
# apart different texts stored under one id.
START_BITS = 40
NULL_ID = (1 << 63) - 1

ROUTED = "later boolean, key long, doc long, at long, length int"
SPANS = "doc long, at long, length int"

Columns = tuple[np.ndarray, ...]


def document_key() -> F.Column:
    """The id used inside: null ids sort after all others and count as one id."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))


def text_mark() -> F.Column:
    """Mark of the text, in the high bits of a span's position."""
    return F.shiftleft(F.pmod(F.xxhash64("text"), F.lit(1 << 16)), START_BITS)


def later_than_first(key: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """True for each row whose key also occurs at an earlier (doc, at)."""
    out = np.zeros(len(key), bool)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    repeated = np.zeros(len(key), bool)
    repeated[1:] = same
    repeated[:-1] |= same
    rows = order[repeated]
    if not len(rows):
        return out
    rows = rows[np.lexsort((at[rows], doc[rows], key[rows]))]
    starts = np.flatnonzero(np.concatenate([[True], key[rows][1:] != key[rows][:-1]]))
    first = rows[np.repeat(starts, np.diff(np.append(starts, len(rows))))]
    out[rows] = (doc[rows] != doc[first]) | (at[rows] != at[first])
    return out


def touching(doc: np.ndarray, at: np.ndarray, length: np.ndarray) -> Columns:
    """The spans with those that overlap or touch in one document joined."""
    if not len(doc):
        return doc, at, length
    order = np.lexsort((at, doc))
    doc, at, end = doc[order], at[order], (at + length)[order]
    opens = np.ones(len(doc), bool)
    # A span joins the one before it; a gap is only kept where no longer span reaches over it.
    opens[1:] = (doc[1:] != doc[:-1]) | (at[1:] > end[:-1])
    first = np.flatnonzero(opens)
    return doc[first], at[first], (np.maximum.reduceat(end, first) - at[first]).astype(np.int32)


def gathered(parts: Iterator[Columns], limit: int = GROUP_ROWS) -> Iterator[Columns]:
    """Join column tuples into larger ones of about `limit` rows."""
    held: list[Columns] = []
    rows = 0
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows >= limit:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, rows = [], 0
    if rows:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def table(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names.split())


def later_occurrences(df: DataFrame, spans: Callable[[pa.RecordBatch], Iterator[Columns]]) -> DataFrame:
    """Rows (doc, at, length) of each span whose key also occurs earlier.

    `spans` turns a batch of df into columns key (uint64), doc, at (int64) and length (int32).
    Earlier means a smaller doc, or a smaller position in the same one.
    """

    def settle_own(batches):
        for key, doc, at, length in gathered(s for b in batches for s in spans(b)):
            later = later_than_first(key, doc, at)
            found = touching(doc[later], at[later], length[later])
            yield table("later key doc at length", np.ones(len(found[0]), bool), mix(found[0].view(np.uint64)).view(np.int64), *found)
            rest = ~later
            yield table("later key doc at length", later[rest], key[rest].view(np.int64), doc[rest], at[rest], length[rest])

    def settle_all(batches):
        # A shuffle partition is settled as a whole; its size follows the number of partitions.
        columns = ("later", "key", "doc", "at", "length")
        parts = (tuple(b.column(c).to_numpy(zero_copy_only=False) for c in columns) for b in batches)
        for later, key, doc, at, length in gathered(parts, 1 << 62):
            out = later.copy()
            open_rows = np.flatnonzero(~later)
            out[open_rows] = later_than_first(key[open_rows], doc[open_rows], at[open_rows])
            yield table("doc at length", doc[out], at[out], length[out])

    return df.mapInArrow(settle_own, ROUTED).repartition("key").mapInArrow(settle_all, SPANS)


def spans_by_document(spans: DataFrame) -> DataFrame:
    """One row per document with its spans; their number is bounded by the text's length."""
    return spans.groupBy("doc").agg(F.collect_list(F.struct("at", "length")).alias("spans"))


def merged(at: np.ndarray, length: np.ndarray, mark: int) -> list[tuple[int, int]]:
    """Disjoint (start, end) of the spans that carry the text's mark, in order; touching ones join."""
    at = at.astype(np.int64)
    own = (at >> START_BITS << START_BITS) == mark
    start = at[own] - mark
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate((start + length[own])[order]) if len(start) else start
    if not len(start):
        return []
    cut = np.flatnonzero(start[1:] > end[:-1])
    return list(zip(start[np.append(0, cut + 1)].tolist(), end[np.append(cut, len(end) - 1)].tolist(), strict=True))


RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def packed(documents: DataFrame) -> DataFrame:
    """doc, mark, the other columns but the text as `row`, and the compressed text, to shuffle less."""
    others = [quoted(c) for c in documents.columns if c != "text"]
    keyed = documents.select(document_key().alias("doc"), text_mark().alias("mark"), F.struct(*others).alias("row"), "text")
    kind = with_row(keyed.schema["row"].dataType, "packed binary", before="doc long, mark long")

    def pack(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            small = [zlib.compress(t.as_buffer(), 1) if t.is_valid else b"" for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(small, pa.binary())], names=["doc", "mark", "row", "packed"])

    return keyed.mapInArrow(pack, kind)


def unpacked(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 texts of a compressed column; a null text is empty."""
    return (zlib.decompress(t) if t else b"" for t in column.to_pylist())


def without_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Packed documents without the spans' bytes: `row`, the remaining bytes as `kept`, and their figures."""
    joined = documents.join(spans.hint("merge"), "doc", "left").select("mark", "row", "packed", "spans")
    out = with_row(documents.schema["row"].dataType, f"kept binary, {RESULT}")

    def cut(batches):
        for batch in batches:
            mark, rows = batch.column("mark").to_pylist(), []
            for data, own, spans in zip(unpacked(batch.column("packed")), mark, batch.column("spans"), strict=True):
                gone = []
                if spans.is_valid:
                    found = spans.values
                    gone = merged(found.field("at").to_numpy(), found.field("length").to_numpy(), own)
                kept, last = [], 0
                for start, end in gone:
                    kept.append(data[last:start])
                    last = end
                left = b"".join([*kept, data[last:]])
                rows.append((left, len(data), len(data) - len(left), len(gone), hashlib.sha256(left).hexdigest()))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                names=["row", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.mapInArrow(cut, out)
