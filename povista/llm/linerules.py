"""Quality rules that judge every line first, then the document by what is left.

A line fails if it is mostly symbols or capitals, a menu of separated items,
a notice such as a licence line, a long run of words without any sentence
mark, words said again and again, or a copy of an earlier line. Failed lines are removed, and a document
that loses too much of its text is rejected. So is one with too few words, or
with too many words in passages of eight words that it repeats.

Defined results: a null or empty text has no words and is not kept; the first
of equal lines is not a copy; lines without words never count. Columns of the
input named like new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from povista.llm.words import mix, shingles, span_hashes, text_slices, word_spans

WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Phrases of notices that stand on pages of every kind.
NOTICES = (r"all rights reserved|copyright ©|©|licen[sc]ed under|creative commons|terms of (use|service)|privacy policy|"
           r"accept cookies|uses cookies|sign in|log in|subscribe now|enable javascript|share on|read more|click here")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of the words, letters or text of a line or document."""
    min_words: int = 20
    max_repeated: float = 0.3
    max_symbols_per_word: float = 0.3
    max_capitals: float = 0.7
    min_letters: int = 12
    max_separators_per_word: float = 0.25
    words_without_mark: int = 40
    max_stutter: float = 0.3
    notice: str = NOTICES
    notice_words: int = 30
    max_lost: float = 0.5


def _is(*groups: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(b"".join(groups))] = True
    return out


_CAPITAL, _LETTER = _is(bytes(range(65, 91))), _is(bytes(range(65, 91)), bytes(range(97, 123)))
_SYMBOL, _SEPARATOR, _MARK = _is(b"#*$%&|<>"), _is(b"|>\xbb\xb7\xa2"), _is(b".!?:;\xa6\x82")


def _within(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many positions are set in each span."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[ends] - total[starts]


def _copies(hashes: np.ndarray, rows: np.ndarray, every: bool) -> np.ndarray:
    """Which items equal another of their row: all of them, or all but the first."""
    _, first, which, counts = np.unique(mix(hashes + mix(rows.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    if every:
        return counts[which] > 1
    again = np.ones(len(hashes), bool)
    again[first] = False
    return again


def _judge(data: np.ndarray, offsets: np.ndarray, rules: LineRules):
    """Counts and verdict per row of a slice; and its lines (starts, ends, row) with whether each stays."""
    n = len(offsets) - 1
    starts, ends, first = word_spans(data, offsets)
    n_words = np.diff(first)
    chars = _within((data & 0xC0) != 0x80, starts, ends)
    word_chars = np.concatenate([[0], np.cumsum(chars)])

    hashes = span_hashes(data, starts, ends, fold_case=False)
    windows, bounds = shingles(hashes, first, WINDOW)
    of = np.repeat(np.arange(n), np.diff(bounds))
    found = np.flatnonzero(_copies(windows, of, every=True))
    at = found - bounds[of[found]] + first[of[found]]
    edges = np.zeros(len(starts) + WINDOW + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW, -1)
    repeated = _within(np.cumsum(edges)[:len(starts)] > 0, first[:-1], first[1:])

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([offsets[1:], breaks]))
    per_row = np.diff(np.searchsorted(breaks, offsets)) + 1
    row = np.repeat(np.arange(n), per_row)
    low, high = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    words, size = high - low, word_chars[high] - word_chars[low]
    count = lambda kind: _within(kind[data], line_starts, line_ends)
    filled = np.flatnonzero(words > 0)
    copy = np.zeros(len(words), bool)
    copy[filled] = _copies(span_hashes(data, line_starts[filled], line_ends[filled], fold_case=False), row[filled], every=False)
    letters = count(_LETTER)
    same = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1])]) if len(hashes) else np.zeros(1, int)
    stutter = np.where(words > 1, same[np.maximum(high - 1, 0)] - same[np.minimum(low, len(same) - 1)], 0)
    text = pa.StringArray.from_buffers(len(row), pa.py_buffer(np.append(line_starts, offsets[-1:]).astype(np.int32)), pa.py_buffer(data))
    notice = pc.match_substring_regex(text, rules.notice, ignore_case=True).to_numpy(zero_copy_only=False)
    fails = (copy | (count(_SYMBOL) > rules.max_symbols_per_word * words)
             | ((letters >= rules.min_letters) & (count(_CAPITAL) > rules.max_capitals * letters))
             | ((words > 3) & (count(_SEPARATOR) > rules.max_separators_per_word * words))
             | ((words > 3) & (stutter > rules.max_stutter * words))
             | ((words >= rules.words_without_mark) & (count(_MARK) == 0))
             | (notice & (words <= rules.notice_words))) & (words > 0)

    sums = lambda x: np.bincount(row, x, n).astype(np.int64)
    counts = (n_words, word_chars[first[1:]] - word_chars[first[:-1]], _within(_SYMBOL[data], offsets[:-1], offsets[1:]), sums(copy), repeated)
    failed = (n_words < rules.min_words) | (100 * repeated > round(100 * rules.max_repeated) * n_words)
    lost = sums(np.where(fails, size, 0))
    return counts, failed, ~failed & (lost <= rules.max_lost * counts[1]), (line_starts, line_ends, row, ~fails)


def clean(docs: DataFrame, text: str = "text", keep: list[str] | None = None, cleaned: str | None = "clean_text",
          rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with their counts, ``base_failed``, ``kept`` and the text of the lines that stay.

    ``keep`` names the columns to return beside them (all if not given);
    without ``cleaned`` no text is put together.
    """
    new = [*COUNTS, "base_failed", "kept", *([cleaned] if cleaned else [])]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    schema = docs.select(kept)
    for c in new:
        schema = schema.withColumn(c, F.lit(None).cast("long" if c in COUNTS else "string" if c == cleaned else "boolean"))
    schema = schema.schema
    source = docs.select(F.col(text).alias("_source_text"), *kept)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts, texts = [], []
            for _, _, data, offsets in text_slices(b.column(0)):
                counts, failed, good, (starts, ends, row, stays) = _judge(data, offsets, rules)
                parts.append((*counts, failed, good))
                if cleaned:
                    lines = [[] for _ in range(len(offsets) - 1)]
                    for k in np.flatnonzero(stays):
                        lines[row[k]].append(data[starts[k]:ends[k]].tobytes())
                    texts += [b"\n".join(x).decode() for x in lines]
            columns = [np.concatenate(x) for x in zip(*parts)]
            yield pa.RecordBatch.from_arrays([*b.columns[1:], *map(pa.array, columns), *([pa.array(texts, pa.string())] if cleaned else [])], schema.names)

    return source.mapInArrow(judge, schema)
