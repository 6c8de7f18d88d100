"""Finds benchmark passages in texts, edited ones included, by the q-gram lemma.

A passage of m letters that occurs in a text with at most k edits shares at least
m + 1 - q (k + 1) of its character q-grams with the text, all on neighbouring diagonals
(text offset minus passage offset). So shared q-grams are counted in overlapping diagonal
bands, and only regions that reach this bound are verified, by a banded alignment.

Case, spacing and punctuation don't count: letters and digits are compared alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.text_arrays import NOT_LETTER, column_bytes

Q = 8
#: Letters (in bytes) of an item that are compared at a time; longer items are cut.
WINDOW = 400
#: An item with fewer letters is no evidence of a leak and takes no part.
SHORTEST = 32
PIECE = 1 << 20
#: Benchmark text, in characters, that tasks hold at a time.
BLOCK = 8_000_000

FOUND = "array<struct<item:bigint,begin:bigint,end:bigint,edits:int>>"


@dataclass(frozen=True)
class Passages:
    """Benchmark windows with an index of their q-grams.

    ``grams`` are sorted; those of ``grams[i]`` occur at ``spots[first[i]:first[i + 1]]``,
    places in the windows' joined letters.
    """

    letters: list[bytes]
    items: np.ndarray
    budgets: np.ndarray
    starts: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    spots: np.ndarray
    maybe: np.ndarray


def _letters(text: str | None) -> bytes:
    values = np.frombuffer((text or "").lower().encode(), dtype=np.uint8)
    return values[~NOT_LETTER[values]].tobytes()


def _grams(letters: np.ndarray) -> np.ndarray:
    """Each run of eight bytes as one integer."""
    if len(letters) < Q:
        return np.zeros(0, dtype=np.uint64)
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(letters, Q)) \
        .view("<u8").ravel()


def _slot(grams: np.ndarray) -> np.ndarray:
    return grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)


def _windows(letters: bytes) -> list[bytes]:
    """An item whole, or cut so that any ``WINDOW`` letters of it hold a whole window.

    The last half window and what the even cuts leave over at the end are windows too.
    """
    size, half = len(letters), WINDOW // 2
    if size <= WINDOW:
        return [letters]
    spans = {(at, at + half) for at in range(0, size - half + 1, half)}
    spans |= {(size - half, size), ((size - half - 1) // half * half, size)}
    return [letters[begin:end] for begin, end in sorted(spans)]


def index(items: list[tuple[int, str | None]], edit_rate: float = 0.1) -> Passages:
    """Index items ``(number, text)``; ``edit_rate`` is the share of letters that may be edited."""
    windows, owners = [], []
    for item, text in items:
        letters = _letters(text)
        if len(letters) < SHORTEST:
            continue
        for window in _windows(letters):
            windows.append(window)
            owners.append(item)
    lengths = np.array([len(w) for w in windows], dtype=np.int64)
    budgets = np.minimum((lengths * edit_rate).astype(np.int64), (lengths + 1) // Q - 2)
    starts = np.r_[0, np.cumsum(lengths)].astype(np.int64)
    grams = [_grams(np.frombuffer(w, dtype=np.uint8)) for w in windows]
    spots = np.concatenate([starts[i] + np.arange(len(g)) for i, g in enumerate(grams)] or
                           [np.zeros(0, dtype=np.int64)])
    grams = np.concatenate(grams or [np.zeros(0, dtype=np.uint64)])
    order = np.argsort(grams, kind="stable")
    distinct, first = np.unique(grams[order], return_index=True)
    maybe = np.zeros(1 << 22, dtype=bool)
    maybe[_slot(distinct)] = True
    return Passages(windows, np.array(owners, dtype=np.int64), budgets, starts, distinct,
                    np.r_[first, len(grams)].astype(np.int64), spots[order], maybe)


def _regions(letters: np.ndarray, known: Passages) -> Iterator[tuple[int, int]]:
    """Windows and diagonals (band starts) whose shared q-grams reach the lemma's bound."""
    grams = _grams(letters)
    place = np.flatnonzero(known.maybe[_slot(grams)])
    at = np.minimum(np.searchsorted(known.grams, grams[place]), len(known.grams) - 1)
    same = known.grams[at] == grams[place]
    place, at = place[same], at[same]
    counts = known.first[at + 1] - known.first[at]
    place = np.repeat(place, counts)
    spot = known.spots[np.arange(len(place)) + np.repeat(known.first[at] - (np.cumsum(counts) - counts), counts)]
    window = np.searchsorted(known.starts, spot, side="right") - 1
    width = 2 * known.budgets[window] + 1
    diagonal = place - (spot - known.starts[window]) + WINDOW
    band = diagonal // width + 1
    span = len(letters) + 2 * WINDOW + 2
    # a passage's own q-gram counts once, however often a repetitive text has it
    total = known.starts[-1]
    each = np.unique(np.concatenate([band * total + spot, (band - 1) * total + spot]))
    band, spot = np.divmod(each, total)
    window = np.searchsorted(known.starts, spot, side="right") - 1
    keys, shared = np.unique(window * span + band, return_counts=True)
    window, band = np.divmod(keys, span)
    lengths = np.diff(known.starts)[window]
    enough = shared >= lengths + 1 - Q * (known.budgets[window] + 1)
    for w, b in zip(window[enough].tolist(), band[enough].tolist()):
        yield w, (b - 1) * int(2 * known.budgets[w] + 1) - WINDOW


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Fewest edits that turn ``passage`` into a stretch of ``text``, with its begin and end.

    Only alignments on diagonals ``low`` to ``high`` (text offset minus passage offset) count.
    """
    width = high - low + 1
    far = 1 << 20
    slots = np.arange(width)
    # cost * 2**32 + begin: the least keeps the fewest edits and where the stretch begins
    unit = np.int64(1 << 32)
    begin = slots + low
    state = np.where((begin >= 0) & (begin <= len(text)), np.clip(begin, 0, None), far * unit)
    for i, letter in enumerate(passage):
        place = i + begin
        inside = (place >= 0) & (place < len(text))
        differs = np.ones(width, dtype=np.int64)
        differs[inside] = text[place[inside]] != letter
        best = np.where(inside, state + differs * unit, far * unit)
        best[:-1] = np.minimum(best[:-1], state[1:] + unit)
        best = np.where((place + 1 >= 0) & (place < len(text)), best, far * unit)
        state = np.minimum.accumulate(best - slots * unit) + slots * unit
    least = int(np.argmin(state))
    return int(state[least] // unit), int(state[least] % unit), len(passage) + low + least


def _search(letters: np.ndarray, known: Passages) -> dict[int, tuple[int, int, int]]:
    """For each item found in a text's letters: edits, begin and end of its best stretch."""
    found: dict[int, tuple[int, int, int]] = {}
    whole = letters.tobytes()
    for window, low in _regions(letters, known):
        budget = int(known.budgets[window])
        exact = whole.find(known.letters[window])
        if exact >= 0:
            found[int(known.items[window])] = 0, exact, exact + len(known.letters[window])
            continue
        passage = np.frombuffer(known.letters[window], dtype=np.uint8)
        high = low + 4 * budget + 1
        edits, begin, end = align(passage, letters, low - budget, high + budget)
        item = int(known.items[window])
        if edits <= budget and (edits, begin, end) < found.get(item, (budget + 1, 0, 0)):
            found[item] = edits, begin, end
    return found


def _find(texts: pa.Array, known: Passages) -> list[list[dict]]:
    """The items found in each text, with begin and end in its characters."""
    results: list[list[dict]] = [[] for _ in range(len(texts))]
    if not len(known.grams):
        return results
    values, bounds = column_bytes(pc.utf8_lower(texts))
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + PIECE, side="right")) - 1)
        part = values[bounds[row]:bounds[last]]
        kept = np.flatnonzero(~NOT_LETTER[part])
        edges = np.searchsorted(kept, bounds[row:last + 1] - bounds[row])
        letters = part[kept]
        suspects = {int(r) for window, low in _regions(letters, known)
                    for r in range(*_rows_near(edges, low, low + len(known.letters[window])
                                               + 5 * int(known.budgets[window]) + 2))} if len(letters) >= Q else ()
        for r in sorted(suspects):
            own = letters[edges[r]:edges[r + 1]]
            for item, (edits, begin, end) in sorted(_search(own, known).items()):
                text = values[bounds[row + r]:bounds[row + r + 1]].tobytes()
                bytes_at = kept[edges[r] + np.array([begin, end - 1])] - (bounds[row + r] - bounds[row])
                start, stop = (len(text[:b].decode(errors="ignore")) for b in bytes_at)
                results[row + r].append({"item": item, "begin": start, "end": stop + 1, "edits": edits})
        row = last
    return results


def _rows_near(edges: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """First and past-last row with letters between two places."""
    return (max(0, int(np.searchsorted(edges, max(low, 0), side="right")) - 1),
            min(len(edges) - 1, int(np.searchsorted(edges, max(high, 0), side="left"))))


def passages_in(known: Passages):
    """A column function: the benchmark items a text contains, as an array of structs."""

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(_find(texts, known), type=pa.list_(pa.struct(
            [("item", pa.int64()), ("begin", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])))

    return find


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, edit_rate: float) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size, each indexed."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")) \
        .dropna().distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + size // BLOCK
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block)
        yield index([(r.item, r.text) for r in part.orderBy("item", "text").collect()], edit_rate)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id, item, begin, end, edits`` for each benchmark item that a text contains.

    ``begin`` and ``end`` are characters of the lower-cased text; ``edits`` are those of the
    best match. Null and empty texts contain nothing. Items that are null or have fewer than
    32 letters take no part; an item longer than 400 letters is found by any 400 of them.
    """
    parts = [docs.select(F.col(id_col), F.inline(passages_in(known)(F.col(text_col))))
             for known in _blocks(benchmark, item_col, item_text_col, edit_rate)]
    return reduce(DataFrame.union, parts).withColumnRenamed("item", item_col)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item."""
    for known in _blocks(benchmark, item_col, item_text_col, edit_rate):
        docs = docs.where(F.size(passages_in(known)(F.col(text_col))) == 0)
    return docs
