"""Counts that describe texts, vectorised over blocks: words, symbols, repeated lines and phrases."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from logweave.llm.hashing import BYTE_CODES, Block, SpanHasher, Words, lowered, mix, words_of

PHRASE = 3
NEWLINE = 10


def _byte_set(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


SYMBOLS = _byte_set(b"#*$%&|<>")
SPACES = _byte_set(b" \t\n\x0b\x0c\r")
STOPS = _byte_set(b".!?,;:")
DIGITS = _byte_set(b"0123456789")
CAPITALS = _byte_set(bytes(range(65, 91)))
# Every code point has one byte that is not a continuation byte.
LEADING = (np.arange(256) & 0xC0) != 0x80


def per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of true flags in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])


def again(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its key is found more than once in its group, and whether it is found before it."""
    both = key ^ mix(group.astype(np.uint64) + np.uint64(1))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    repeated, before = np.zeros(len(key), bool), np.zeros(len(key), bool)
    before[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated, before


@dataclass
class Lines:
    """Lines with a word: their text, words first..last, and a hash that ignores case and spacing."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    repeated: np.ndarray


@dataclass
class TextCounts:
    """Counts by text of a block."""

    words: Words
    lines: Lines
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def _lines(block: Block, words: Words, text: np.ndarray) -> Lines:
    breaks = block.data == NEWLINE
    line = np.cumsum(breaks)[words.starts] if len(text) else np.zeros(0, np.int64)
    opens = np.ones(len(line), bool)
    opens[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(line))
    owner, at = text[first], np.flatnonzero(breaks)
    after = np.searchsorted(at, words.starts[first])
    start = np.maximum(block.ends[owner], np.append(at, -1)[after - 1] + 1)
    end = np.minimum(block.ends[owner + 1], np.append(at, len(block.data))[after])
    raw = SpanHasher(BYTE_CODES[block.data]).contents(start, end)
    plain = SpanHasher(BYTE_CODES[lowered(block.data)]).contents(words.starts, words.ends)
    return Lines(owner, first, last, SpanHasher(plain).contents(first, last), again(owner, raw)[1])


def count_texts(block: Block) -> TextCounts:
    words = words_of(block, lower=False)
    n_words = np.diff(words.bounds)
    text = np.repeat(np.arange(len(n_words)), n_words)
    lines = _lines(block, words, text)
    phrases = SpanHasher(words.hashes).runs(PHRASE)
    start = np.flatnonzero(text[: len(phrases)] == text[PHRASE - 1 :]) if len(phrases) else np.zeros(0, np.int64)
    start = start[again(text[start], phrases[start])[0]]
    covered = np.zeros(len(text), bool)
    for step in range(PHRASE):
        covered[start + step] = True
    return TextCounts(
        words, lines, n_words,
        per_text(LEADING[block.data] & ~SPACES[block.data], block.ends),
        per_text(SYMBOLS[block.data], block.ends),
        np.bincount(lines.text[lines.repeated], minlength=len(n_words)),
        np.bincount(text[covered], minlength=len(n_words)),
    )
