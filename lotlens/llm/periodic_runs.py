"""Finds stretches of text that say the same thing over and over, and cuts each down to its first period.

A run is a stretch of words with period ``p``: words ``p`` apart are equal, and no neighbouring word goes on so.
It is a pair of equal stretches that begin ``p`` apart and can't be extended on either side. All such pairs come
out of the text's LCP-interval tree, read from the leaves up: an interval holds every place where the same words
follow, and its subintervals' places meet in it for the first time. Of the places that meet, only neighbours
with different words on their left can begin a run, and their distance tells whether the run is long enough.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.tables import free_name
from lotlens.llm.text_arrays import by_slices, column_bytes, mix, pieces, row_of, span_hashes, word_bounds

#: Bytes of text worked on at a time; a longer text is taken as a whole.
GROUP = 2 << 20


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the rows they are in."""
    values, bounds = column_bytes(texts)
    hashes, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for text, starts, rows in pieces(values, bounds):
        begin, end = word_bounds(text, starts)
        hashes.append(span_hashes(text)(begin, end))
        owners.append(row_of(begin, starts, rows))
    return np.concatenate(hashes), np.concatenate(owners)


def _suffixes(words: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """All places in the order of the words that follow them.

    Words are ordered by their hashes, within their own text. Orders by 1, 2, 4, ... words follow from one
    another, and a place leaves once no other has the same words after it.
    """
    rank = np.unique(mix(words) + owners.astype(np.uint64), return_inverse=True)[1]
    sizes = np.bincount(rank)
    rank = (np.cumsum(sizes) - sizes)[rank]
    rank = np.r_[rank, -1]
    order = np.zeros(len(words), dtype=np.int64)
    active, known = np.arange(len(words)), 1
    while len(active):
        ahead = active + known
        ahead = np.where((ahead < len(words)) & (owners[np.minimum(ahead, len(words) - 1)] == owners[active]), ahead, -1)
        after = rank[ahead]
        sort = np.argsort(rank[active] * (len(words) + 1) + after + 1)
        active, after, own = active[sort], after[sort], rank[active[sort]]
        at = np.arange(len(active))
        new_own = np.r_[True, own[1:] != own[:-1]]
        place = own + at - np.maximum.accumulate(np.where(new_own, at, 0))
        new = new_own | np.r_[True, after[1:] != after[:-1]]
        order[place] = active
        rank[active] = place[np.maximum.accumulate(np.where(new, at, 0))]
        alone = new & np.r_[new[1:], True]
        known *= 2
        active = active[~alone]
    return order


def _common(words: np.ndarray, ends: np.ndarray, left: np.ndarray, right: np.ndarray, least: int) -> np.ndarray:
    """How many words after each of two places are equal, within their text; zero for fewer than ``least``."""
    over = span_hashes(words)
    common = np.zeros(len(left), dtype=np.int64)
    room = np.minimum(ends[left] - left, ends[right] - right)
    pairs = np.flatnonzero(room >= least)
    pairs = pairs[over(left[pairs], left[pairs] + least) == over(right[pairs], right[pairs] + least)]
    common[pairs] = least
    step = 1 << int(room[pairs].max(initial=1)).bit_length()
    while step:
        longer = pairs[common[pairs] + step <= room[pairs]]
        a, b = left[longer] + common[longer], right[longer] + common[longer]
        common[longer[over(a, a + step) == over(b, b + step)]] += step
        step >>= 1
    return common


def _meet(places: list, others: list, common: int, words: list, starts: set, periods: int, runs: set) -> list:
    """Join two sorted lists of places that ``common`` equal words follow; where they meet, runs may begin."""
    if len(places) < len(others):
        places, others = others, places
    last = None
    for place, coming in zip(others, others[1:] + [None]):
        at = bisect_left(places, place)
        before = places[at - 1] if at and places[at - 1] != last else None
        behind = places[at] if at < len(places) and (coming is None or places[at] < coming) else None
        for first, second in ((before, place), (place, behind)):
            if first is not None and second is not None and (second - first) * periods <= common \
                    and (first in starts or words[first - 1] != words[second - 1]):
                runs.add((first, second - first + common, second - first))
        places.insert(at, place)
        last = place
    return places


def _runs(words: np.ndarray, owners: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, by start and period."""
    periods = min_periods - 1
    least = min(max(periods * p, min_length - p) for p in range(1, min_length + 1))
    order = _suffixes(words, owners)
    if not len(order):
        return []
    ends = np.searchsorted(owners, owners, side="right")
    common = np.r_[np.where(owners[order[:-1]] == owners[order[1:]],
                            _common(words, ends, order[:-1], order[1:], least), 0), 0]
    inside = np.flatnonzero((common > 0) | np.r_[False, common[:-1] > 0])
    starts = set(np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]]).tolist())
    words_list, runs, open_ = words.tolist(), set(), []
    for place, after in zip(order[inside].tolist(), common[inside].tolist()):
        places = [place]
        while open_ and open_[-1][0] > after:
            size, waiting = open_.pop()
            places = _meet(waiting, places, size, words_list, starts, periods, runs)
        if not after:
            continue
        if open_ and open_[-1][0] == after:
            places = _meet(open_.pop()[1], places, after, words_list, starts, periods, runs)
        open_.append((after, places))
    smallest = {}
    for start, length, period in runs:
        if length >= min_length:
            smallest[start, length] = min(period, smallest.get((start, length), period))
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda run: (run[0], run[2]))


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about :data:`GROUP` bytes together, or one long text."""
    bounds = column_bytes(texts)[1]
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + GROUP, side="right")) - 1)
        yield at, min(stop, len(texts))
        at = stop


def find_runs(min_length: int = 6, min_periods: int = 4):
    """A column function: the runs of a text as an array of ``start, length, period``, by start, then period.

    ``start`` counts words from zero. A run has at least ``min_length`` words and ``min_periods`` (two or more) times its
    smallest period. A null text has no runs. Words compare exactly.
    """

    @F.arrow_udf("array<struct<start: long, length: long, period: long>>")
    def runs_of(texts: pa.Array) -> pa.Array:
        offsets, found = [0], []
        for begin, stop in _groups(texts):
            words, owners = _words(texts.slice(begin, stop - begin))
            first = np.searchsorted(owners, np.arange(stop - begin + 1))
            runs = _runs(words, owners, min_length, min_periods)
            rows = owners[[start for start, _, _ in runs]] if runs else np.zeros(0, dtype=np.int64)
            found += [(start - first[row], length, period) for row, (start, length, period) in zip(rows, runs)]
            offsets += (offsets[-1] + np.searchsorted(rows, np.arange(stop - begin), side="right")).tolist()
        columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
        fields = [pa.array(np.ascontiguousarray(c)) for c in columns]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.StructArray.from_arrays(fields, ["start", "length", "period"]))

    return runs_of


def _collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, runs):
        words = (text.as_py() or "").encode().split()
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        for run in found.as_py() or ():
            edges[run["start"] + run["period"]] += 1
            edges[run["start"] + run["length"]] -= 1
        out.append(b" ".join(words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)).decode())
    return pa.array(out, pa.string())


def _all_collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    return by_slices(_collapsed, texts, runs)


def collapse_runs(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """``docs`` with each run cut down to its first period, plus the column ``runs`` (see :func:`find_runs`).

    A word goes if any run has it after that run's first period. Kept words are joined by one blank. A null text stays
    null. Every row is judged alone, so ids may be null or repeated. A column ``runs`` of ``docs`` is replaced.
    """
    runs = free_name(docs, "found")
    found = docs.withColumn(runs, find_runs(min_length, min_periods)(F.col(text_col)))
    text = F.when(F.col(text_col).isNotNull(), F.arrow_udf(_all_collapsed, "string")(F.col(text_col), F.col(runs)))
    return found.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "runs"],
                        F.col(runs).alias("runs"))
