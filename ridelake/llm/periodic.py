"""Periodic runs: stretches of a text whose words repeat after a fixed number of words, and the text without the repeats.

A diagonal is the set of word pairs that lie a fixed lag apart.  Each word, taken
with the words after it, continues the diagonal that leads to its latest earlier
occurrence; words that occur nowhere else touch no diagonal.  A diagonal that has
matched long enough without a break is a run.

Looking at a word alone would bring up each of its earlier occurrences, which for a
frequent word in a long text are too many.  With a context of at least one period,
the latest earlier occurrence inside a run lies exactly one smallest period back, so
it is the only one needed.  Contexts double from pass to pass, each serving the lags
that it is long enough for, and only words whose shorter context repeats go on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import add_text_columns

LEAST_WORDS, LEAST_PERIODS = 6, 4
"""A run has at least so many words, and at least so many times its period."""


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, smallest period) of all runs in a sequence of word numbers, by start, then period."""
    n, found, context = len(words), [np.zeros((0, 3), np.int64)], 1
    name = np.unique(words, return_inverse=True)[1].astype(np.int64)
    alive = np.arange(n)
    while len(alive := alive[alive + context < n]):
        alive = alive[name[alive + context] >= 0]
        seen = name[alive] * (n + 1) + name[alive + context]
        lags, context = context, 2 * context
        order = np.argsort(seen, kind="stable")
        seen, place = seen[order], alive[order]
        again = np.diff(seen, prepend=-1) == 0
        lag = np.diff(place, prepend=0)
        diagonal = np.flatnonzero(again & (lag >= lags) & (lag < context))
        found.append(unbroken(place[diagonal], lag[diagonal], context))
        shared = again | np.append(again, False)[1:]
        name = np.full(n, -1, np.int64)
        name[place[shared]] = np.cumsum(~again)[shared]
        alive = np.flatnonzero(name >= 0)
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def unbroken(place: np.ndarray, lag: np.ndarray, context: int) -> np.ndarray:
    """Runs (start, length, period) from the matches of diagonals, given in any order; ``context`` words match at each place."""
    order = np.argsort(place)
    place, lag = place[order], lag[order]
    first = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(lag, prepend=-1) != 0))
    matches, period = np.diff(np.append(first, len(place))), lag[first]
    length = matches + period + context - 1
    runs = np.stack([place[first] - period, length, period], axis=1)
    return runs[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]


def collapse_runs(df: DataFrame, *, text: str = "text") -> DataFrame:
    """Add each text's periodic runs and the text with every run cut to its first period.

    Words are what white space (blank, tab, line breaks) separates, counted from 0.  New
    columns: ``n_words``; ``runs``, the (start, length, period) of every stretch of words
    with that smallest period that can't be extended either way, by start, then period;
    and ``collapsed``, the words that are left, joined by one blank.  Runs have at least
    6 words and 4 periods.

    Null and empty texts, and those of blanks only, have no words, no runs and an empty
    ``collapsed``.  Texts of any length are handled whole; time grows a little faster than
    their length.  Repeated rows are all kept, an empty table gives an empty result, and
    columns with the names of new ones are replaced.
    """

    def measure(texts: list[bytes]) -> list:
        split = [t.split() for t in texts]
        sizes = np.array([len(words) for words in split])
        ends = np.cumsum(sizes)
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for words in split for w in words), np.int64, ends[-1])
        runs = find_runs(ids + np.repeat(np.arange(len(texts)), sizes) * (len(numbers) + 1))
        owner = np.searchsorted(ends, runs[:, 0], side="right")
        for document in np.unique(owner):
            kept = np.ones(sizes[document], bool)
            for start, length, period in runs[owner == document] - [ends[document] - sizes[document], 0, 0]:
                kept[start + period : start + length] = False
            split[document] = [split[document][i] for i in np.flatnonzero(kept)]
        runs[:, 0] -= (ends - sizes)[owner]
        offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], names=["start", "length", "period"])
        return [sizes, pa.ListArray.from_arrays(pa.array(offsets), spans), pa.array([b" ".join(w) for w in split]).cast(pa.string())]

    return add_text_columns(
        df, text, "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", measure
    )


def run_digest(collapsed: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """One line for each text of ``collapse_runs``: its longest run (ties: the first, then that of the shortest period) and checksums of all.

    ``exponent_milli`` tells how often the period fits, in thousandths.  ``runs_sha256`` is taken over a line
    ``start,length,period`` for each run, ``collapsed_sha256`` over the words that are left.
    """
    ranked = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("earlier"), (-r.period).alias("shorter"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapsed.select(key, "runs", F.array_max(ranked)["run"].alias("run"), listed.alias("listed"), "collapsed").select(
        key, F.size("runs").cast("long").alias("n_runs"), "run.start", "run.length", "run.period",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
