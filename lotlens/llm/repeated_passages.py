"""Removes passages that stood earlier in the corpus, found with suffix automata.

Of every passage of at least ``min_words`` words only the first occurrence stays. Comparing all texts with all
others would grow with the square of the corpus, so passages meet in shards of bounded size:

* Every window of ``min_words`` words has an anchor, its group of five words with the smallest hash. Equal windows
  have equal anchors. Neighbouring windows around one anchor are a passage, a little longer than a window.
* Equal passages are looked at once; all but the first are repeats as a whole. A passage that its own text had before
  is known to be one without meeting others.
* Different passages with the same anchor may share some windows. They go to one shard, which reads them in corpus
  order: each is streamed through a suffix automaton of all before it, which gives the longest stretch that ends at
  each word and was there before. Windows within such stretches are repeats too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.llm.tables import free_name, settle
from lotlens.llm.text_arrays import column_bytes, mix, pieces, row_of, span_hashes, word_bounds

ANCHOR = 5
#: Words worked on at a time, and distinct passages that one automaton holds, about.
STRETCH = 1 << 19
SHARD_PASSAGES = 5000
#: A place is one number: checksum of the text (24 bits), first word (31 bits), windows less one (8 bits).
_START, _WINDOWS, _LONGEST = 8, 1 << 8, (1 << 31) - 1


class SuffixAutomaton:
    """All stretches of the word lists added so far."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, steps: dict, link: int, length: int) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _shortened(self, state: int, word, target: int) -> int:
        """The state for ``word`` after ``state``, split off ``target`` if that also has longer stretches."""
        if self.length[target] == self.length[state] + 1:
            return target
        split = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = split
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def add(self, words: list) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._shortened(last, word, self.next[last][word])
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._shortened(state, word, self.next[state][word])
            last = new

    def matches(self, words: list) -> Iterator[int]:
        """For each word the length of the longest stretch that ends there and is known."""
        state = size = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            yield size


def _moved(place: int, words: int, windows: int) -> int:
    """The place of ``windows`` windows that begin so many words further on."""
    return place - place % _WINDOWS + (words << _START) + windows - 1


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` neighbours stands, the first if there are several."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        size += step
    return at


def _told_apart(row: np.ndarray, start: np.ndarray, count: np.ndarray, anchor: np.ndarray, digest: np.ndarray,
                most: int) -> tuple[np.ndarray, ...]:
    """The passages and whether each stood before in its own text.

    Those that did need no search. Neighbours among them are joined, up to ``most``, and get anchors of
    their own, so a text that says one thing over and over doesn't burden a single task.
    """
    again = np.ones(len(row), dtype=bool)
    again[np.unique(mix(digest + row.astype(np.uint64)), return_index=True)[1]] = False
    joins = again[1:] & again[:-1] & (row[1:] == row[:-1]) & (start[1:] == start[:-1] + count[:-1])
    at = np.arange(len(row))
    turn = at - np.maximum.accumulate(np.where(np.r_[True, ~joins], at, 0))
    begin = np.flatnonzero(turn % most == 0)
    row, start, again = row[begin], start[begin], again[begin]
    spread = mix((row << 31 | start).astype(np.uint64))
    return row, start, np.add.reduceat(count, begin), np.where(again, spread, anchor[begin]), digest[begin], again


def _passages(texts: pa.Array, min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows, first words, numbers of windows, anchors, digests and repeat flags of the passages of some texts."""
    values, bounds = column_bytes(texts)
    words, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for text, starts, rows in pieces(values, bounds):
        begin, end = word_bounds(text, starts)
        words.append(span_hashes(text)(begin, end))
        owners.append(row_of(begin, starts, rows))
    words, owners = np.concatenate(words), np.concatenate(owners)
    first = np.searchsorted(owners, np.arange(len(texts)))
    anchor = min(ANCHOR, min_words)
    for at in range(0, len(words) - min_words + 1, STRETCH):
        part, owner = (a[at:at + STRETCH + min_words - 1] for a in (words, owners))
        over = span_hashes(part)
        groups = np.arange(len(part) - anchor + 1)
        hashes = over(groups, groups + anchor)
        lowest = _lowest(hashes, min_words - anchor + 1)
        windows = np.flatnonzero(owner[:len(lowest)] == owner[min_words - 1:])
        if not len(windows):
            continue
        lowest = lowest[windows]
        new = np.flatnonzero(np.r_[True, (lowest[1:] != lowest[:-1]) | (np.diff(windows) != 1)])
        start, count = windows[new], np.diff(np.r_[new, len(windows)])
        row = owner[start]
        yield _told_apart(row, at + start - first[row], count, hashes[lowest[new]],
                          over(start, start + count + min_words - 1), _WINDOWS // (min_words - anchor + 1))


def _found_again(words: list, automaton: SuffixAutomaton, min_words: int) -> Iterator[tuple[int, int]]:
    """First window and number of windows of each stretch of ``words`` that the automaton knows."""
    begin = count = 0
    for end, size in enumerate(automaton.matches(words)):
        if size >= min_words:
            begin, count = (begin, count + 1) if count else (end - min_words + 1, 1)
        elif count:
            yield begin, count
            count = 0
    if count:
        yield begin, count


def _repeats(rows: DataFrame, id_type: str, min_words: int, shard_passages: int) -> DataFrame:
    """``id, place`` of all windows in ``rows(id, text, version)`` that stood earlier."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            version = batch["version"].to_numpy() << (_START + 31)
            for row, start, count, anchor, digest, again in _passages(batch["text"], min_words):
                yield pa.record_batch({"id": batch["id"].take(pa.array(row)), "anchor": anchor.view(np.int64),
                                       "digest": digest.view(np.int64),
                                       "place": version[row] | start << _START | count - 1, "again": again})

    copies = Window.partitionBy("anchor", "digest").orderBy("id", "place")
    marked = rows.mapInArrow(passages, f"id {id_type}, anchor long, digest long, place long, again boolean") \
        .repartition("anchor") \
        .withColumn("first", ~F.col("again") & (F.rank().over(copies) == 1)) \
        .withColumn("passages", F.count_if("first").over(Window.partitionBy("anchor"))) \
        .where(~F.col("first") | (F.col("passages") > 1))
    marked = settle(marked.select("id", "place", "first", F.when(F.col("first"), F.col("anchor")).alias("anchor"),
                                  (F.col("passages") > shard_passages).alias("common")))

    version = F.shiftright("place", _START + 31)
    unclear = marked.where("first").groupBy("id", version.alias("version")) \
        .agg(F.collect_set(F.struct("place", "anchor", "common")).alias("passages"))
    shards = 1 + marked.where("first").count() // shard_passages

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of each passage. Those with a very common anchor are dealt window by window, by all their words."""
        for batch in batches:
            rows, keys, places, content = [], [], [], []
            for row, (text, passages) in enumerate(zip(batch["text"], batch["passages"])):
                words = text.as_py().encode().split()
                for passage in passages.as_py():
                    place = passage["place"]
                    start, count = place >> _START & _LONGEST, place % _WINDOWS + 1
                    cuts = [(at, 1) for at in range(start, start + count)] if passage["common"] else [(start, count)]
                    for at, size in cuts:
                        rows.append(row)
                        keys.append(None if passage["common"] else passage["anchor"])
                        places.append(_moved(place, at - start, size))
                        content.append(b" ".join(words[at:at + size + min_words - 1]))
            yield pa.record_batch({"id": batch["id"].take(pa.array(rows, pa.int64())), "key": pa.array(keys, pa.int64()),
                                   "place": pa.array(places, pa.int64()),
                                   "words": pa.array(content, pa.binary()).cast(pa.string())})

    def search(shard: pa.Table) -> pa.Table:
        order = pc.sort_indices(shard, sort_keys=[("id", "ascending"), ("place", "ascending")],
                                null_placement="at_start")
        shard, automaton = shard.take(order), SuffixAutomaton()
        rows, places, last = [], [], None
        columns = (shard[c].to_pylist() for c in ("id", "place", "words"))
        for row, (owner, place, text) in enumerate(zip(*columns)):
            if (owner, place) == last:  # a repeated row
                continue
            last = owner, place
            words = text.split(" ")
            for begin, count in _found_again(words, automaton, min_words):
                rows.append(row)
                places.append(_moved(place, begin, count))
            automaton.add(words)
        return pa.table({"id": shard["id"].take(pa.array(rows, pa.int64())), "place": pa.array(places, pa.int64())})

    same_row = rows["id"].eqNullSafe(unclear["id"]) & (rows["version"] == unclear["version"])
    shard = F.pmod(F.xxhash64(F.coalesce("key", F.xxhash64("words"))), F.lit(shards))
    found = rows.join(unclear, same_row).select(rows["id"], "text", "passages") \
        .mapInArrow(excerpts, f"id {id_type}, key long, place long, words string") \
        .groupBy(shard.alias("shard")).applyInArrow(search, f"id {id_type}, place long")
    return marked.where("not first").select("id", "place").union(found)


def remove_repeats(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   shard_passages: int = SHARD_PASSAGES) -> DataFrame:
    """``docs`` without the words of passages that stood earlier, plus ``n_words`` and ``n_removed``.

    A passage is ``min_words`` (up to 260) or more consecutive words of one text, compared exactly. Earlier means in
    a row with a smaller id, or before in the same text; a null id is the smallest. Kept words are joined by one
    blank. A null text stays null and has no words. A row that is repeated counts once and all its
    copies get the same result; of different texts with one id, either may count as the earlier.
    """
    version = F.crc32(F.coalesce(F.col(text_col), F.lit(""))).bitwiseAND(F.lit((1 << 24) - 1))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), version.alias("version")) \
        .where(F.col("text").isNotNull())
    found = _repeats(rows, dict(rows.dtypes)["id"], min_words, shard_passages)
    found = found.groupBy(F.col("id").alias("_id"), F.shiftright("place", _START + 31).alias("_version")) \
        .agg(F.collect_list("place").alias("_places"))

    @F.arrow_udf("text string, n_words long, n_removed long")
    def kept(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, found_at in zip(texts, places):
            if not text.is_valid:
                out.append((None, 0, 0))
                continue
            words = text.as_py().encode().split()
            size = len(words)
            edges = np.zeros(size + 1, dtype=np.int64)
            if found_at.is_valid:
                place = found_at.values.to_numpy()
                start = place >> _START & _LONGEST
                np.add.at(edges, start, 1)
                np.add.at(edges, start + place % _WINDOWS + min_words, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            out.append((b" ".join(words).decode(), size, size - len(words)))
        columns = list(zip(*out)) or [[], [], []]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            ["text", "n_words", "n_removed"])

    result = free_name(docs, "result")
    same_row = F.col(id_col).eqNullSafe(F.col("_id")) & (version == F.col("_version"))
    joined = docs.join(found, same_row, "left").withColumn(result, kept(F.col(text_col), F.col("_places")))
    others = [F.col(result)["text"].alias(c) if c == text_col else docs[c] for c in docs.columns
              if c not in ("n_words", "n_removed")]
    return joined.select(*others, F.col(result)["n_words"].alias("n_words"), F.col(result)["n_removed"].alias("n_removed"))
