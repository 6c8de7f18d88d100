"""Scores texts by context-tree weighting over the bytes of the corpus.

Each byte is eight binary decisions. For every decision and every context of zero to six preceding
bytes, a Krichevsky-Trofimov estimate is made from the training texts. The estimates of all depths are mixed
by how well each explains the training texts, as weighted over all context trees at once. A context
that no training text has passes on the mix of the shorter ones.

The corpus is dealt into blocks and the model into shards by the last three bytes of a context. A block asks each shard
for the distinct byte sequences and words that its own texts have, so neither the model nor the corpus is ever in one
place. Sorted sequences travel as packed arrays, a few bytes each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.tables import settle
from lotlens.llm.text_arrays import LOWER, column_bytes, mix, pieces, row_of, span_hashes, word_bounds

DEPTH = 6
#: Bytes of text in a block, about.
BLOCK = 32 << 20
#: Contexts of more than this many bytes are summed within their shard, the others over all shards.
TOP = 2
#: Blocks that a shard takes up at once.
FAN = 64
#: Words are known by 63 bits of a hash, as negative keys; this one is the end of a text.
END = -1
NEWLINE = 10
_END_OF_NOTHING = int.from_bytes(bytes([NEWLINE] * (DEPTH + 1)), "big")


def _keys(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and keys of all byte sequences (a byte after its context) and all words.

    A text counts as its lower-cased words, a blank after each but the last, and a line feed as its end.
    """
    values, bounds = column_bytes(texts)
    empty = np.flatnonzero(np.diff(bounds) == 0)
    yield np.r_[empty, np.arange(len(texts))], np.r_[np.full(len(empty), _END_OF_NOTHING), np.full(len(texts), END)]
    at = int(bounds[0])
    for text, starts, rows in pieces(values, bounds):
        at += len(text)
        done = bounds[rows + 1] <= at
        text = LOWER[text]
        begin, end = word_bounds(text, starts)
        owner = row_of(begin, starts, np.arange(len(rows)))
        words = (span_hashes(text)(begin, end) | np.uint64(1 << 63)).view(np.int64)
        yield rows[owner], np.where(words == END, END - 1, words)

        sizes, counts = end - begin, np.bincount(owner, minlength=len(rows))
        bare = done & (counts == 0)
        pads = np.arange(len(rows)) * DEPTH + np.cumsum(np.r_[0, bare[:-1]])
        first = np.cumsum(np.r_[0, sizes + 1])
        place = first[:-1] + pads[owner] + DEPTH
        out = np.full(first[-1] + len(rows) * DEPTH + bare.sum(), NEWLINE, dtype=np.uint8)
        inside = np.repeat(begin - np.cumsum(np.r_[0, sizes[:-1]]), sizes) + np.arange(sizes.sum()) if len(begin) \
            else np.zeros(0, dtype=np.int64)
        out[np.repeat(place - begin, sizes) + inside] = text[inside]
        last = np.r_[owner[1:] != owner[:-1], True][:len(owner)]
        out[(place + sizes)[~(last & done[owner])]] = 32

        starts_out = pads + np.cumsum(np.r_[0, np.bincount(owner, sizes + 1, minlength=len(rows))[:-1]]).astype(np.int64)
        scored = np.ones(len(out), dtype=bool)
        scored[(starts_out[:, None] + np.arange(DEPTH)).ravel()] = False
        key = np.zeros(len(out) - DEPTH, dtype=np.int64)
        for back in range(DEPTH + 1):
            key |= out[DEPTH - back:len(out) - back].astype(np.int64) << (8 * back)
        scored = scored[DEPTH:]
        yield rows[row_of(np.flatnonzero(scored) + DEPTH, starts_out, np.arange(len(rows)))], key[scored]


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers, compressed; the bytes of equal weight stand together."""
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    return _codec().compress(np.ascontiguousarray(planes).tobytes(), asbytes=True)


def _unpacked(packed: bytes, size: int, kind: type = np.int64) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(_codec().decompress(packed, width * size, asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


def _codec() -> pa.Codec:
    return pa.Codec("zstd", compression_level=6)


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows joined into compressed tables of about ``block_bytes`` of text, one table a row."""
    def block() -> pa.RecordBatch:
        table, out = pa.Table.from_batches(waiting), pa.BufferOutputStream()
        with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression=_codec())) as stream:
            stream.write_table(table)
        return pa.record_batch({"texts": pa.array([out.getvalue().to_pybytes()], pa.binary())})

    waiting, size = [], 0
    for batch in batches:
        bounds = column_bytes(batch["text"])[1]
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block_bytes - size, side="right")) - 1)
            waiting.append(batch.slice(at, stop - at))
            size += int(bounds[min(stop, len(batch))] - bounds[at])
            at = stop
            if size >= block_bytes or at < len(batch):
                yield block()
                waiting, size = [], 0
    if waiting:
        yield block()


def _texts(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(block).read_all()


def _counted(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    if len(keys) == 1:
        return keys[0], counts[0]
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), minlength=len(found)).astype(np.int64)


def _rows(keys: np.ndarray, counts: np.ndarray, **others) -> dict:
    """Columns of one stored array of sorted keys."""
    return {**others, "size": len(keys), "keys": _packed(np.diff(keys, prepend=0)), "counts": _packed(counts)}


def _stored(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(_unpacked(row["keys"], row["size"])), _unpacked(row["counts"], row["size"])


PACKED = "size long, keys binary, counts binary"
_PACKED = [("size", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]


def _wanted(number: int, block: pa.Table, shards: int) -> pa.RecordBatch:
    """Distinct keys of a block's texts, and how often its training texts have each, by shard."""
    trains = ~block["held_out"].to_numpy()
    key, count = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    waiting, size = [], 0

    def with_waiting() -> tuple[np.ndarray, np.ndarray]:
        learnt, times = np.unique(np.concatenate([k[t] for k, t in waiting]), return_counts=True)
        others = np.unique(np.concatenate([k[~t] for k, t in waiting]))
        return _counted([key, learnt, others], [count, times, np.zeros(len(others), dtype=np.int64)])

    for row, found in _keys(block["text"].combine_chunks()):
        waiting.append((found, trains[row]))
        size += len(found)
        if size >= 4 << 20:
            key, count = with_waiting()
            waiting, size = [], 0
    if waiting:
        key, count = with_waiting()
    ending = np.where(key >= 0, key >> 8 & (1 << 8 * (TOP + 1)) - 1, key)
    shard = (mix(ending.view(np.uint64)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    rows = [_rows(key[order[a:b]], count[order[a:b]], block=number, shard=i)
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    return pa.RecordBatch.from_pylist(rows, pa.schema([("block", pa.int64()), ("shard", pa.int64()), *_PACKED]))


def _merged(parts: pa.Table) -> pa.Table:
    """One array of the keys that several blocks have in a shard."""
    keys, counts = zip(*map(_stored, parts.to_pylist()))
    row = _rows(*_counted(list(keys), list(counts)), block=min(parts["block"].to_pylist()), shard=parts["shard"][0].as_py())
    return pa.Table.from_pylist([row], pa.schema([("block", pa.int64()), ("shard", pa.int64()), *_PACKED]))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x >= 0.5, by Stirling's series from x + 6 on."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - shift


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov chance of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Levels:
    """Binary nodes of some depths: for each depth sorted ids with counts, weighted log chance and the share of the
    node's own estimate in it.

    A node is a context and the decisions already made on the byte; its id is ``context << 8 | 1bbb``.
    """

    def __init__(self) -> None:
        self.ids: dict[int, np.ndarray] = {}
        self.counts: dict[int, np.ndarray] = {}
        self.weighted: dict[int, np.ndarray] = {}
        self.stays: dict[int, np.ndarray] = {}

    def add(self, depth: int, ids: np.ndarray, counts: np.ndarray, below: np.ndarray | None) -> None:
        """Sum up the counts (zeros, ones) of each node and the weights ``below`` it."""
        self.ids[depth], place = np.unique(ids, return_inverse=True)
        self.counts[depth] = np.stack([np.bincount(place, c, minlength=len(self.ids[depth])) for c in counts]).astype(float)
        own = _estimate(*self.counts[depth])
        self.weighted[depth] = own if below is None else \
            np.logaddexp(own, np.bincount(place, below, minlength=len(self.ids[depth]))) - np.log(2)
        self.stays[depth] = np.ones(len(own)) if below is None else \
            np.exp(np.minimum(own - np.log(2) - self.weighted[depth], 0))

    def up(self, depth: int) -> None:
        """Make the nodes of ``depth`` from those one deeper."""
        ids = self.ids[depth + 1]
        self.add(depth, _shorten(ids, depth), self.counts[depth + 1], self.weighted[depth + 1])


def _shorten(ids: np.ndarray, depth: int) -> np.ndarray:
    return (ids >> 8 & (1 << 8 * depth) - 1) << 8 | ids & 255


def _deep_levels(keys: np.ndarray, counts: np.ndarray) -> Levels:
    """The depths below ``TOP``, for all contexts with some endings."""
    seen = (counts > 0) & (keys >= 0)
    keys, counts = keys[seen], counts[seen].astype(float)
    ids, ones = [], []
    for turn in range(8):
        ids.append(keys >> 8 << 8 | 1 << turn | (keys & 255) >> (8 - turn))
        ones.append(counts * (keys >> (7 - turn) & 1))
    ones = np.concatenate(ones)
    levels = Levels()
    levels.add(DEPTH, np.concatenate(ids), np.stack([np.tile(counts, 8) - ones, ones]), None)
    for depth in range(DEPTH - 1, TOP, -1):
        levels.up(depth)
    return levels


def _tops(shard: pa.Table) -> pa.Table:
    """What a shard's nodes add to their parents at depth ``TOP``; for words (as node -1) their count and number."""
    keys, counts = _stored(shard.to_pylist()[0])
    levels, words = _deep_levels(keys, counts), counts[keys < 0]
    top = TOP + 1
    return pa.table({"node": np.r_[_shorten(levels.ids[top], TOP), -1],
                     "zeros": np.r_[levels.counts[top][0], words.sum()],
                     "ones": np.r_[levels.counts[top][1], (words > 0).sum()],
                     "below": np.r_[levels.weighted[top], 0.0]})


def _chances(keys: np.ndarray, levels: Levels) -> np.ndarray:
    """Log10 chance of each key's byte after its context."""
    total = np.zeros(len(keys))
    for turn in range(8):
        node = keys >> 8 << 8 | 1 << turn | (keys & 255) >> (8 - turn)
        bit = keys >> (7 - turn) & 1
        chance, left, last = np.zeros(len(keys)), np.ones(len(keys)), np.full(len(keys), 0.5)
        for depth in range(DEPTH + 1):
            if not len(levels.ids.get(depth, ())):
                break
            ids = _shorten(node, depth)
            at = np.minimum(np.searchsorted(levels.ids[depth], ids), len(levels.ids[depth]) - 1)
            known = levels.ids[depth][at] == ids
            counts = levels.counts[depth][:, at]
            estimate = np.where(known, (np.where(bit, counts[1], counts[0]) + 0.5) / (counts.sum(axis=0) + 1), last)
            stays = np.where(known, levels.stays[depth][at], 1.0)
            chance += left * stays * estimate
            left, last = left * (1 - stays), estimate
        total += np.log10(chance + left * last)
    return total


def _model(shards: DataFrame) -> tuple[DataFrame, int, int]:
    """``shard, size, keys, counts, values``: log10 chance of each byte sequence, count of each word; and the numbers
    of all words and of different ones."""
    # nodes of at most TOP bytes, whatever the size of the corpus
    top = shards.groupBy("shard").applyInArrow(_tops, "node long, zeros double, ones double, below double") \
        .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toPandas()
    words, top = top[top["node"] < 0], top[top["node"] >= 0]
    shallow = Levels()
    shallow.add(TOP, top["node"].to_numpy(dtype=np.int64), top[["zeros", "ones"]].to_numpy(dtype=float).T,
                top["below"].to_numpy(dtype=float))
    for depth in range(TOP - 1, -1, -1):
        shallow.up(depth)

    def chances(shard: pa.Table) -> pa.Table:
        keys, counts = _stored(shard.to_pylist()[0])
        levels = _deep_levels(keys, counts)
        for part in ("ids", "counts", "stays"):
            getattr(levels, part).update(getattr(shallow, part))
        values = counts.astype(np.float64)
        values[keys >= 0] = _chances(keys[keys >= 0], levels)
        return shard.select(["shard", "size", "keys"]).append_column("values", pa.array([values.tobytes()], pa.binary()))

    model = shards.groupBy("shard").applyInArrow(chances, "shard long, size long, keys binary, values binary")
    return model, int(words["zeros"].sum()), int(words["ones"].sum())


def _answers(asked: pa.Table, model: pa.Table) -> pa.Table:
    """The values of the keys that some blocks have in a shard."""
    rows = []
    for row in model.to_pylist():
        known, values = np.cumsum(_unpacked(row["keys"], row["size"])), np.frombuffer(row["values"])
        for part in asked.to_pylist():
            found = values[np.searchsorted(known, np.cumsum(_unpacked(part["keys"], part["size"])))]
            rows.append({"block": part["block"], "size": part["size"], "keys": part["keys"],
                         "found": _packed(found.astype(np.float32))})
    return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()),
                                                 ("found", pa.binary())]))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK) -> DataFrame:
    """A row for each row of ``docs``, scored by a model of those that are not ``held_out``.

    ``score`` is the log10 chance of the text under the context tree and ``bits_per_byte`` its code length.
    For comparison, ``base_score`` is that under word frequencies with one added to each count. ``n_tokens``
    counts words and the text's end, ``n_known`` those that training texts have, ``train_tokens`` all in training
    texts. A null text counts as empty, a null ``held_out`` as held out. Without training texts every
    byte has the same chance.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(True)).alias("held_out"))
    texts = settle(rows.mapInArrow(lambda batches: _blocks(batches, block_bytes), "texts binary")
                   .withColumn("block", F.monotonically_increasing_id()))
    blocks = texts.count()
    shards = 16 * max(1, math.isqrt(blocks))

    def wanted_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block in zip(batch["block"], batch["texts"]):
                yield _wanted(number.as_py(), _texts(block.as_py()), shards)

    def turn(turns: int) -> Column:
        """Deals blocks to so many groups."""
        return F.pmod(F.xxhash64("block"), F.lit(turns))

    packed = f"block long, shard long, {PACKED}"
    wanted = settle(texts.mapInArrow(wanted_keys, packed))
    turns = -(-blocks // FAN) or 1
    counts, left = wanted.groupBy("shard", turn(turns)).applyInArrow(_merged, packed), turns
    while left > 1:
        left = -(-left // FAN)
        counts = counts.groupBy("shard", turn(left)).applyInArrow(_merged, packed)
    model, tokens, distinct = _model(settle(counts))
    every_turn = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long")))
    answers = wanted.select(F.col("shard").alias("asked"), "block", "size", "keys", turn(turns).alias("turn")) \
        .groupBy("asked", "turn").cogroup(model.withColumn("turn", every_turn).groupBy("shard", "turn")) \
        .applyInArrow(_answers, "block long, size long, keys binary, found binary")

    def score(block: pa.Table, values: pa.Table) -> pa.Table:
        texts, parts = _texts(block["texts"][0].as_py()), values.to_pylist()
        keys = np.concatenate([np.cumsum(_unpacked(p["keys"], p["size"])) for p in parts])
        found = np.concatenate([_unpacked(p["found"], p["size"], np.float32) for p in parts])
        order = np.argsort(keys)
        keys, found = keys[order], found[order].astype(np.float64)
        count = len(texts)
        score, base, size, words, known = np.zeros((5, count))
        for row, key in _keys(texts["text"].combine_chunks()):
            order = np.argsort(key)  # neighbours are found fast
            row, key = row[order], key[order]
            value = found[np.searchsorted(keys, key)]
            word = key < 0
            score += np.bincount(row[~word], value[~word], minlength=count)
            size += np.bincount(row[~word], minlength=count)
            base += np.bincount(row[word], np.log10((value[word] + 1) / (tokens + distinct + 1)), minlength=count)
            words += np.bincount(row[word], minlength=count)
            known += np.bincount(row[word], value[word] > 0, minlength=count)
        return pa.table({"id": texts["id"], "held_out": texts["held_out"], "n_tokens": words.astype(np.int64),
                         "n_known": known.astype(np.int64), "base_score": base, "score": score,
                         "bits_per_byte": -score * np.log2(10) / np.maximum(size, 1)})

    id_type = dict(docs.select(id_col).dtypes)[id_col]
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
               "bits_per_byte double") \
        .select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                "base_score", "score", "bits_per_byte")
