"""Line-first cleaning: drop the lines that fail punctuation, navigation or boilerplate rules, then the documents that lost too much."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ridelake.llm.common import WORD_SEPARATORS, add_text_columns

SYMBOLS = "#*$%&|<>"
"""Characters that prose hardly uses; many of them mark menus, markup or noise."""

LINE_ENDS = tuple(".!?:;…\"'”’»)]。！？")
"""Characters that may end a line of prose."""

BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "enable javascript", "lorem ipsum",
    "privacy policy", "terms of service", "terms of use", "use of cookies",
)
"""Phrases that mark a short line as page furniture."""


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the cleaning; shares are of a line's or a document's words."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeated_percent: int = 30
    short_line: int = 20
    max_symbol_share: float = 0.1
    max_shouted_share: float = 0.3
    min_kept_share: float = 0.5


COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, n_kept_words bigint, clean_text string"
)


def repeated_words(words: list[bytes], width: int) -> int:
    """How many words lie in a run of ``width`` words that occurs at least twice, the first one included.

    Rolling hashes find the runs that may repeat; only those are compared word by word.
    """
    n = len(words) - width + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = codes[:n].copy()
    for k in range(1, width):
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled += codes[k : k + n]
    ordered = np.sort(rolled)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(rolled, twice)).tolist()
    runs = Counter(tuple(words[i : i + width]) for i in starts)
    change = np.zeros(len(words) + 1, np.int64)
    for i in starts:
        if runs[tuple(words[i : i + width])] > 1:
            change[i] += 1
            change[i + width] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def line_fails(line: str, n_words: int, rules: LineRules) -> bool:
    """Whether a line that has words breaks a punctuation, navigation or boilerplate rule."""
    if not line.rstrip().endswith(LINE_ENDS):
        return True
    if line.count("!!") + line.count("??") > rules.max_shouted_share * n_words:
        return True
    if sum(map(line.count, SYMBOLS)) > rules.max_symbol_share * n_words + 1:
        return True
    if n_words > rules.short_line:
        return False
    lowered = line.lower()
    return any(phrase in lowered for phrase in BOILERPLATE)


def measure(data: bytes, rules: LineRules) -> tuple:
    """The values of :data:`COLUMNS` for one text."""
    text = data.decode("utf-8", "replace")
    words = data.split()
    n_words = len(words)
    lines, sizes = [], []
    for line, raw in zip(text.split("\n"), data.split(b"\n")):
        lines.append(line)
        sizes.append(len(raw.split()))
    worded = [line for line, size in zip(lines, sizes) if size]
    n_repeated = repeated_words(words, rules.repeat_window)
    base_failed = n_words < rules.min_words or 100 * n_repeated > rules.max_repeated_percent * n_words
    passed = [not size or not line_fails(line, size, rules) for line, size in zip(lines, sizes)]
    n_kept = sum(size for size, ok in zip(sizes, passed) if ok)
    return (
        n_words,
        len(text) - sum(map(text.count, WORD_SEPARATORS)),
        sum(map(text.count, SYMBOLS)),
        len(worded) - len(set(worded)),
        n_repeated,
        base_failed,
        not base_failed and n_kept >= rules.min_kept_share * n_words,
        n_kept,
        "\n".join(line for line, ok in zip(lines, passed) if ok),
    )


def clean_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Every row of ``docs`` with its measures, its verdict ``kept`` and its ``clean_text``.

    A null or empty text has no words and is not kept.  Rows are judged one by one,
    so equal rows get equal results; an empty table gives an empty result.  Input
    columns that are called like a result column are replaced.
    """

    return add_text_columns(docs, text, COLUMNS, lambda texts: list(zip(*[measure(t, rules) for t in texts])))
