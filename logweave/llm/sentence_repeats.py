"""Remove sentences that lie in a passage which also occurs earlier in the collection.

From each sentence on, and back from each sentence, a run takes at least two consecutive sentences,
and as many as reach `min_words` words. So every sentence of a repeated passage lies in a run inside
the passage. A sentence of PASSAGE_WORDS words is a passage of its own.
Equal runs are joined across all documents; the sentences of every run but the first go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.hashing import SpanHasher, text_blocks, words_of
from logweave.llm.repeats import (
    document_key,
    later_occurrences,
    packed,
    spans_by_document,
    text_mark,
    without_spans,
)
from logweave.llm.staging import staged

MIN_WORDS = 20
PASSAGE_WORDS = 50
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?\n")] = True
# Chinese and Japanese full stop, exclamation and question mark.
_WIDE_ENDS = [int.from_bytes(c.encode(), "big") for c in "。！？"]


def _sentence_ends(data: np.ndarray) -> np.ndarray:
    """Which bytes end a sentence."""
    ends = _ENDS_SENTENCE[data]
    last = np.flatnonzero(data[2:] >= 128) + 2
    code = data[last - 2].astype(np.int64) << 16 | data[last - 1].astype(np.int64) << 8 | data[last]
    ends[last[np.isin(code, _WIDE_ENDS)]] = True
    return ends


def _character_words(data: np.ndarray) -> np.ndarray:
    """Both ends of each character of the scripts that put no space between words, from U+3000 to U+9FFF."""
    first = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    return np.concatenate([first, first + 3])


def _sentence_runs(min_words: int):
    passage_words = max(PASSAGE_WORDS, min_words)

    def spans(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        doc, mark = (batch.column(c).to_numpy() for c in ("doc", "mark"))
        for block in text_blocks(batch.column("text")):
            words = words_of(block, cuts=_character_words(block.data))
            if not len(words.starts):
                continue
            sentence = np.cumsum(_sentence_ends(block.data))[words.starts]
            opens = np.ones(len(sentence), bool)
            opens[1:] = sentence[1:] != sentence[:-1]
            opens[words.bounds[:-1][words.bounds[:-1] < len(opens)]] = True
            first = np.flatnonzero(opens)
            borders = np.append(first, len(opens))
            text = np.searchsorted(words.bounds, first, "right") - 1
            each, last = np.arange(len(first)), borders[1:]
            ahead = np.maximum(np.searchsorted(borders, first + min_words), each + 2)
            ahead = np.minimum(ahead, np.searchsorted(borders, first + passage_words))
            end = borders[np.minimum(ahead, len(first))]
            back = np.minimum(np.searchsorted(first, last - min_words, "right") - 1, each - 1)
            back = first[np.maximum(np.maximum(back, np.searchsorted(first, last - passage_words, "right") - 1), 0)]
            # Runs that both directions find count once.
            new = end[np.searchsorted(first, back)] != last
            first, end, text = np.append(first, back[new]), np.append(end, last[new]), np.append(text, text[new])
            whole = (first >= words.bounds[text]) & (end <= words.bounds[text + 1]) & (end - first >= min_words)
            # A text's last sentence has no other after it.
            whole &= (np.searchsorted(borders, end) - np.searchsorted(borders, first) > 1) | (end - first >= passage_words)
            first, end, text = first[whole], end[whole], text[whole]
            start = words.starts[first]
            yield (SpanHasher(words.hashes).contents(first, end), doc[text + block.first],
                   mark[text + block.first] + start - block.ends[text], (words.ends[end - 1] - start).astype(np.int32))

    return spans


def remove_repeated_sentences(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per row of `documents` (doc_id, text): the text without repeated sentences, and what went.

    Returns doc_id, text, n_bytes, n_removed (bytes) and n_spans (separate removed passages).
    Sentences end at . ! ? or a line break, also in their Chinese forms; words compare with A-Z as
    a-z and any white space, and each Chinese or Japanese character counts as a word.
    The first occurrence, by doc_id and position, stays; null ids sort last. A null text gives
    an empty one. Passages under `min_words` words are never removed.
    """
    texts = documents.select(document_key().alias("doc"), text_mark().alias("mark"), "text")
    spans = staged(later_occurrences(texts, _sentence_runs(min_words)), "repeated_sentences")
    out = without_spans(packed(documents.select("doc_id", "text")), spans_by_document(spans))
    return out.select("row.doc_id", F.decode("kept", "UTF-8").alias("text"), "n_bytes", "n_removed", "n_spans")
