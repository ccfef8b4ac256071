"""Find phrases whose words occur together more often than their parts explain.

The texts form a de Bruijn graph: every run of three words is an edge between the two
overlapping runs of two, weighted by how often it occurs. Only these edges are counted.
What flows out of a node, plus the runs that end with a piece of text, gives the counts of
shorter phrases. Nodes with one way in and one way out are passed through, which leaves the whole
passages that frequent phrases lie in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.hashing import mix
from logweave.llm.staging import staged
from logweave.llm.vector_blocks import first_rows

# Words that a task counts at a time. Three of their numbers fit one 64-bit integer.
CHUNK_WORDS = 1 << 18
# Bytes of text per group of phrases, which one task adds up in memory.
GROUP_BYTES = 4 << 20
MAX_TASKS = 20_000
# Bins in which a group's counts are added up first; phrases in a low bin are rare for certain.
BINS = 1 << 21
# Shares that a language's phrases are ranked in.
DEALS = 256
PIECE_ENDS, GAPS = r"[.,;:!?\n\x0B\x0C\r]", r"[ \t]+"
UNKNOWN = "und"


def _words(lang: pa.Array, text: pa.Array) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Language and word of every word in reading order, and the number of its piece; in blocks."""
    size = np.cumsum(pc.binary_length(text).fill_null(0).to_numpy(zero_copy_only=False))
    cuts = np.searchsorted(size, np.arange(CHUNK_WORDS * 4, size[-1] if len(size) else 0, CHUNK_WORDS * 4)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(text)], strict=True):
        if start >= end:
            continue
        # Copied, as lower-casing a slice of a longer array returns wrong bytes.
        own = text.take(pa.array(np.arange(start, end)))
        own = pc.ascii_lower(own.fill_null("").cast(pa.large_string()))
        pieces = pc.split_pattern_regex(own, PIECE_ENDS)
        words = pc.split_pattern_regex(pieces.flatten(), GAPS)
        piece = pc.list_parent_indices(words)
        flat = words.flatten()
        real = pc.greater(pc.binary_length(flat), 0)
        piece = piece.filter(real)
        langs = lang.slice(start, end - start).take(pc.list_parent_indices(pieces).take(piece))
        yield langs, flat.filter(real), piece.to_numpy()


def _numbered(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value as its place among the sorted distinct ones, from 1, and these values."""
    coded = values.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(1, len(order) + 1)
    return place[coded.indices.to_numpy()] if len(values) else np.zeros(0, np.int64), coded.dictionary.take(pa.array(order))


def _word_hashes(words: pa.Array) -> np.ndarray:
    """A number per word that is alike in every task; only used to deal phrases to groups."""
    ends = np.cumsum(pc.binary_length(words).to_numpy())
    start = np.concatenate([[0], ends[:-1]])
    data = np.frombuffer(pa.concat_arrays([words]).buffers()[2], np.uint8)[: ends[-1]]
    place = np.arange(len(data)) - np.repeat(start, ends - start)
    return mix(np.add.reduceat(mix(data.astype(np.uint64) * np.uint64(257) + place.astype(np.uint64) + np.uint64(1)), start))


def _edges(langs: pa.Array, words: pa.Array, piece: np.ndarray, start: int, end: int):
    """Count the runs of three words that begin in [start, end), cut short where a piece ends.

    Returns the distinct words and languages, and the phrases of up to three words with their
    counts, as numbers of these; 0 stands for no word. The phrase without words counts all words.
    """
    stop = min(end + 2, len(words))
    number, distinct = _numbered(words.slice(start, stop - start))
    lang, names = _numbered(langs.slice(start, stop - start))
    n, base = end - start, len(distinct) + 1
    padded, part = np.append(number, [0, 0]), np.append(piece[start:stop], [-1, -1])
    first = np.unique(lang[:n] * base + padded[:n], return_inverse=True)
    second = np.where(part[1 : n + 1] == part[:n], padded[1 : n + 1], 0)
    third = np.where(part[2 : n + 2] == part[:n], padded[2 : n + 2], 0)
    edge, weight = np.unique((first[1] * base + second) * base + third, return_counts=True)
    node, last = edge // base, edge % base
    # The sorted edges of one node lie together, and so do the nodes of one word.
    out = []
    for level, key in enumerate((node // base, node, edge)):
        opens = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        flow = np.add.reduceat(weight, opens)
        own = first[0][node[opens] // base]
        columns = [own // base, own % base, node[opens] % base if level else 0 * opens, last[opens] if level > 1 else 0 * opens]
        real = columns[level + 1] > 0
        out.append([c[real] for c in (*columns, flow)])
    words_of = np.bincount(lang[:n])
    own = np.flatnonzero(words_of)
    out.append([own, 0 * own, 0 * own, 0 * own, words_of[own]])
    return distinct, names, [np.concatenate(c).astype(np.int32) for c in zip(*out, strict=True)]


def _joined(*parts: pa.Array | str) -> pa.Array:
    kind = pa.large_string()
    return pc.binary_join_element_wise(*[pa.scalar(p, kind) if isinstance(p, str) else p.cast(kind) for p in parts], pa.scalar("", kind))


def _packed(distinct: pa.Array, names: pa.Array, grams: list[np.ndarray], groups: int) -> pa.RecordBatch:
    """The phrases as compressed lines per group: language, line break, words with single spaces."""
    lang, *parts, count = grams
    hashes = np.append(np.uint64(0), _word_hashes(distinct))
    total = np.zeros(len(count), np.uint64)
    for p in parts:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[p])
    group = (total % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    spaced = pa.concat_arrays([pa.array([""], pa.large_string()), _joined(" ", distinct)])
    ahead = _joined(names, "\n")
    text = _joined(ahead.take(pa.array(lang[order] - 1)), *[spaced.take(pa.array(p[order])) for p in parts])
    codec = pa.Codec("zstd", 1)
    rows = []
    for start, end in zip([0, *cuts], [*cuts, len(order)], strict=True):
        own = pa.record_batch({"gram": text.slice(start, end - start), "n": pa.array(count[order[start:end]].astype(np.int64))})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, own.schema, options=pa.ipc.IpcWriteOptions(compression=codec)) as writer:
            writer.write_batch(own)
        rows.append((int(group[order[start]]), sink.getvalue().to_pybytes()))
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())],
                                      names=["group", "packed"])


def _bins(grams: pa.Array) -> np.ndarray:
    """A bin for each phrase, alike for equal ones, from its length and up to 24 of its bytes."""
    _, offsets, data = grams.buffers()
    ends = np.frombuffer(offsets, np.int64)[grams.offset : grams.offset + len(grams) + 1] + 24
    padded = np.concatenate([np.zeros(24, np.uint8), np.frombuffer(data, np.uint8)[: ends[-1] - 24]])
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    length = np.diff(ends)
    total = length.astype(np.uint64)
    for back in (8, 16, 24):
        # Bytes before the phrase itself are shifted out.
        spare = np.clip(back - length, 0, 8).astype(np.uint64) * np.uint64(8)
        part = np.where(spare < 64, eights[ends[1:] - back] >> np.minimum(spare, np.uint64(63)), np.uint64(0))
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + part)
    return (total % np.uint64(BINS)).astype(np.int64)


def count_phrases(documents: DataFrame, min_count: int) -> DataFrame:
    """Every phrase of one to three words that occurs `min_count` times or more in a language.

    Columns lang, w1, w2, w3 (null after the end of a shorter phrase) and n. The row of a language
    without any word counts all its words. A phrase never reaches over the end of a piece. Null
    texts have no words.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(size // GROUP_BYTES) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def finish():
            langs, words = (pa.concat_arrays([h[i] for h in held]) for i in (0, 1))
            offsets = np.cumsum([0] + [int(h[2][-1]) + 1 for h in held[:-1]])
            piece = np.concatenate([h[2] + o for h, o in zip(held, offsets, strict=True)])
            for start in range(0, len(words), CHUNK_WORDS):
                yield _packed(*_edges(langs, words, piece, start, min(start + CHUNK_WORDS, len(words))), groups)

        for batch in batches:
            for block in _words(batch.column("lang"), batch.column("text")):
                if len(block[1]):
                    held.append(block)
                    rows += len(block[1])
                if rows >= CHUNK_WORDS:
                    yield from finish()
                    held, rows = [], 0
        if rows:
            yield from finish()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []

        def finish():
            tables = [pa.ipc.open_stream(p).read_all() for p in held]
            bins = [_bins(t["gram"].combine_chunks() if t["gram"].num_chunks != 1 else t["gram"].chunk(0)) for t in tables]
            reached = np.bincount(np.concatenate(bins), np.concatenate([t["n"].to_numpy() for t in tables]), BINS) >= min_count
            open_ = [t.filter(pc.or_(pa.array(reached[b]), pc.ends_with(t["gram"], "\n"))) for t, b in zip(tables, bins, strict=True)]
            total = pa.concat_tables(open_).group_by("gram").aggregate([("n", "sum")])
            total = total.filter(pc.or_(pc.greater_equal(total["n_sum"], min_count), pc.ends_with(total["gram"], "\n")))
            return pa.RecordBatch.from_arrays([total["gram"].combine_chunks().cast(pa.string()), total["n_sum"].combine_chunks()], names=["gram", "n"])

        for batch in batches:
            for own, packed in zip(batch.column("group").to_pylist(), batch.column("packed"), strict=True):
                if own != group and held:
                    yield finish()
                    held = []
                group = own
                held.append(packed.as_buffer())
        if held:
            yield finish()

    packed = texts.mapInArrow(count, "group long, packed binary")
    tasks = min(groups, MAX_TASKS)
    added = packed.repartition(tasks, "group").sortWithinPartitions("group").mapInArrow(add_up, "gram string, n long")
    # A language may hold a line break, a word cannot.
    words = F.split(F.substring_index("gram", "\n", -1), " ")
    lang = F.expr("left(gram, length(gram) - length(substring_index(gram, '\n', -1)) - 1)")
    return added.select(lang.alias("lang"), *[F.get(words, F.lit(i + 1)).alias(f"w{i + 1}") for i in range(3)], "n")


def whole_passages(edges: DataFrame) -> DataFrame:
    """Join edges (lang, w1, w2, w3) that have one way on and one way in to whole passages.

    Returns the edges with `passage`, the words of the path that they lie on. Edges on a closed
    circle, which has no first word, stand for themselves.
    """
    node = ["lang", "a", "b"]
    into = edges.groupBy("lang", F.col("w2").alias("a"), F.col("w3").alias("b")).agg(F.count(F.lit(1)).alias("n_in"))
    out_of = edges.groupBy("lang", F.col("w1").alias("a"), F.col("w2").alias("b")).agg(F.count(F.lit(1)).alias("n_out"), F.first("w3").alias("c"))
    through = into.where("n_in = 1").join(out_of.where("n_out = 1"), node).select(*node, "c")
    # Each edge points at the next one; in every round it takes over the pointer found there.
    e, t = edges.select("lang", "w1", "w2", "w3").alias("e"), through.alias("t")
    follows = F.struct(F.col("t.a").alias("w1"), F.col("t.b").alias("w2"), F.col("t.c").alias("w3"))
    linked = e.join(t, (F.col("e.lang") == F.col("t.lang")) & (F.col("e.w2") == F.col("t.a")) & (F.col("e.w3") == F.col("t.b")), "left")
    paths = staged(linked.select("e.lang", F.struct("e.w1", "e.w2", "e.w3").alias("edge"), F.when(F.col("t.c").isNotNull(), follows).alias("next"),
                                 F.struct("e.w1", "e.w2", "e.w3").alias("last"), F.lit(0).cast("long").alias("steps")), "paths")
    open_ends = paths.where("next is not null").count()
    while open_ends:
        p, q = paths.alias("p"), paths.alias("q")
        jumped = p.join(q, (F.col("p.lang") == F.col("q.lang")) & (F.col("p.next") == F.col("q.edge")), "left")
        on = F.col("p.next").isNotNull()
        paths = staged(jumped.select("p.lang", "p.edge", F.col("q.next").alias("next"), F.when(on, F.col("q.last")).otherwise(F.col("p.last")).alias("last"),
                                     F.when(on, F.col("p.steps") + F.col("q.steps") + 1).otherwise(F.col("p.steps")).alias("steps")), "paths")
        left = paths.where("next is not null").count()
        if left == open_ends:
            break
        open_ends = left
    ended = paths.where("next is null")
    words = F.transform(F.sort_array(F.collect_list(F.struct((-F.col("steps")).alias("at"), F.col("edge.w1").alias("w"))), asc=True), lambda x: x["w"])
    whole = ended.groupBy("lang", "last").agg(F.concat_ws(" ", words, F.first("last.w2"), F.first("last.w3")).alias("passage"))
    named = ended.join(whole, ["lang", "last"]).select("lang", "edge.*", "passage")
    return edges.join(named, ["lang", "w1", "w2", "w3"], "left").withColumn("passage", F.coalesce("passage", F.concat_ws(" ", "w1", "w2", "w3")))


def collocations(documents: DataFrame, min_count: int = 10, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of two or three words in each language that are bound most closely.

    A phrase of frequency a that is cut into parts of frequencies l and r scores
    floor(1,000,000 a² / (l r)); its lowest-scoring cut counts. Phrases that occur less than
    `min_count` times are left out, and so are those of which a longer frequent phrase makes up
    `absorbed` per cent or more. `passage` is the longest text around a phrase of three words
    that its words always continue to among frequent phrases.

    Texts are lower-cased in A-Z and end pieces at . , ; : ! ? and line breaks. Rows without a
    language count as `und`. Ties go to the more frequent, then the first phrase in byte order.
    """
    grams = staged(count_phrases(documents, min_count), "phrases")
    one = grams.where("w1 is not null and w2 is null").select("lang", F.col("w1").alias("a"), "n")
    two = grams.where("w2 is not null and w3 is null").select("lang", F.col("w1").alias("a"), F.col("w2").alias("b"), "n")
    three = grams.where("w3 is not null")
    total = grams.where("w1 is null").select("lang", F.col("n").alias("total"))

    def part(table: DataFrame, name: str, *words: str) -> DataFrame:
        return table.select("lang", *[F.col(c).alias(w) for c, w in zip("ab", words, strict=False)], F.col("n").alias(name))

    pairs = two.select("lang", F.col("a").alias("w1"), F.col("b").alias("w2"), "n")
    pairs = pairs.join(part(one, "l1", "w1"), ["lang", "w1"]).join(part(one, "r1", "w2"), ["lang", "w2"])
    inside = three.select("lang", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"), "n")
    longer = inside.groupBy("lang", "p.w1", "p.w2").agg(F.max("n").alias("longest"))
    pairs = pairs.join(longer, ["lang", "w1", "w2"], "left").where(F.coalesce(100 * F.col("longest") < absorbed * F.col("n"), F.lit(True)))
    triples = three.join(part(one, "l1", "w1"), ["lang", "w1"]).join(part(two, "r1", "w2", "w3"), ["lang", "w2", "w3"])
    triples = triples.join(part(two, "l2", "w1", "w2"), ["lang", "w1", "w2"]).join(part(one, "r2", "w3"), ["lang", "w3"])

    def score(left: str, right: str) -> F.Column:
        # Decimals, as the products may pass 64 bits.
        return F.expr(f"(cast(n as decimal(19, 0)) * n * 1000000) div (cast({left} as decimal(19, 0)) * {right})")

    def cut(k: int) -> F.Column:
        return F.struct(score(f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))

    scored = pairs.select("lang", "w1", "w2", F.lit(None).cast("string").alias("w3"), "n", cut(1).alias("c")).unionByName(
        triples.select("lang", "w1", "w2", "w3", "n", F.least(cut(1), cut(2)).alias("c")))
    order = [F.desc("c.score"), F.desc("n"), F.col("phrase")]
    named = scored.withColumn("phrase", F.concat_ws(" ", "w1", "w2", "w3")).withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(DEALS)))
    # One language may hold most phrases, so the first ones of each share are found before the first of all.
    ranked = first_rows(first_rows(named, ["lang", "deal"], order, top), ["lang"], order, top)
    passages = whole_passages(three.select("lang", "w1", "w2", "w3"))
    return ranked.join(passages, ["lang", "w1", "w2", "w3"], "left").join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "c.l", "c.r", F.col("total").alias("n"), "c.score", "passage")
