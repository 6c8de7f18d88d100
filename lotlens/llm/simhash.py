"""SimHash near-duplicate groups over deletion-variant signatures.

A text's fingerprint is the bitwise majority of the hashes of its word shingles.
Two fingerprints are linked if they differ in at most three bits. Cut in two halves,
such a pair has one half that differs in one bit at most. So each half is indexed as it
is, and once for each bit with that bit left out; an equality join on these keys finds
every pair, and the other half is then compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.components import components
from lotlens.llm.tables import free_name, settle
from lotlens.llm.text_arrays import LOWER

MAX_BITS = 3
HALF = 32
#: Buckets of more distinct fingerprints than this are linked through shared midpoints.
PAIRED_BUCKET = 1000
KEY = ["half", "out", "value"]
#: Spark's size estimates leave out that each fingerprint has 66 keys, so without this hint it
#: would take the keys for small and broadcast them all through the driver.
SHUFFLED = "merge"


def fingerprint(shingle: int = 3, seed: int = 42):
    """A column function: 64-bit SimHash of lower-cased word shingles.

    A shingle is hashed with XXH64. Shorter texts are one shingle; a text without
    words, or a null, gives zero.
    """
    lower = LOWER.tobytes()

    def of(text: bytes) -> int:
        words = text.translate(lower).split()
        if not words:
            return 0
        count = max(1, len(words) - shingle + 1)
        ones = np.zeros(64, dtype=np.int64)
        for at in range(0, count, 1 << 16):
            stop = min(count, at + (1 << 16))
            hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), seed)
                               for i in range(at, stop)], dtype="<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.uint32)
        return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([of(t.as_py() or b"") for t in texts.cast(pa.binary())], type=pa.int64())

    return fingerprints


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _keys(prints: DataFrame) -> DataFrame:
    """A row for each key of each fingerprint: half (0, 1), bit left out (-1: none), value.

    ``bit`` tells how the fingerprint has the bit left out; pairs that agree in it also
    agree in the whole half and meet there instead.
    """
    halves = F.array(F.shiftrightunsigned("f", HALF), F.col("f").bitwiseAND(F.lit((1 << HALF) - 1)))
    return (prints
            .select("f", F.posexplode(halves).alias("half", "value"))
            .select("f", "half", "value", F.explode(F.sequence(F.lit(-1), F.lit(HALF - 1))).alias("out"))
            .select("f", "half", "out", "value",
                    F.when(F.col("out") >= 0, F.expr("shiftleft(1L, out)")).otherwise(F.lit(0)).alias("mask"))
            .select("f", "half", "out", (F.col("value").bitwiseAND(F.col("mask")) != 0).alias("bit"),
                    F.col("value").bitwiseAND(F.bitwise_not("mask")).alias("value")))


def _flips(bits: int) -> Column:
    """Masks of all sets of up to ``bits`` (1 or 2) of a half's bits."""
    masks = [0] + [1 << i for i in range(HALF)]
    if bits == 2:
        masks += [1 << i | 1 << j for i in range(HALF) for j in range(i)]
    return F.expr(f"array({','.join(f'{m}L' for m in masks)})")


def _through_midpoints(keys: DataFrame) -> DataFrame:
    """Links that connect all near fingerprints of large buckets, few for each fingerprint.

    Two halves at distance two share a midpoint one flip away from both; at distance
    three, one flip from the one and two from the other. All that sit one flip from a
    midpoint are linked to its smallest such fingerprint, and so are, where the first half
    is equal, those two flips away. No pair beyond three bits is linked.
    """
    other = F.when(F.col("half") == 0, F.col("f").bitwiseAND(F.lit((1 << HALF) - 1))) \
        .otherwise(F.shiftrightunsigned("f", HALF))
    keys = keys.withColumn("other", other)
    bucket = ["half", "out", "value", "middle"]

    def around(rows: DataFrame, bits: int) -> DataFrame:
        return rows.withColumn("flip", F.explode(_flips(bits))) \
            .select("f", "half", "out", "value", F.col("other").bitwiseXOR(F.col("flip")).alias("middle"))

    centres = around(keys, 1).groupBy(bucket).agg(F.min("f").alias("b"))
    near = around(keys, 1).join(centres.hint(SHUFFLED), bucket)
    far = around(keys.where("out = -1"), 2).join(centres.hint(SHUFFLED), bucket)
    return near.union(far).select(F.col("f").alias("a"), "b").where("a <> b").distinct()


def _shared_keys(prints: DataFrame) -> DataFrame:
    """The rows of :func:`_keys` whose key can link, with the number ``n`` of fingerprints that have it."""
    keys = _keys(prints)
    shared = keys.groupBy(KEY).agg(F.count("*").alias("n"), F.max("bit").alias("one"),
                                   F.min("bit").alias("none")) \
        .where("n > 1 and (out = -1 or one <> none)").select(*KEY, "n")
    return keys.join(shared.hint(SHUFFLED), KEY)


def links(prints: DataFrame, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints ``f`` that connect all near ones."""
    keys = settle(_shared_keys(prints))
    small, large = keys.where(F.col("n") <= paired_bucket), keys.where(F.col("n") > paired_bucket)
    left = small.where("not bit").select(*KEY, F.col("f").alias("a"))
    right = small.where("bit or out = -1").select(*KEY, F.col("f").alias("b"))
    pairs = left.join(right.hint(SHUFFLED), KEY).where((F.col("out") >= 0) | (F.col("a") < F.col("b"))) \
        .where(_differing("a", "b") <= MAX_BITS).select("a", "b")
    return pairs.union(_through_midpoints(large)) if large.take(1) else pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """``id, fingerprint, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that is reachable over links of at most three
    differing bits, the row's own included. Rows without text have fingerprint zero and
    are linked like any other; null ids never name a component unless all its ids are null.
    """
    rows = settle(docs.select(F.col(id_col).alias("id"),
                              fingerprint(shingle)(F.col(text_col)).alias("f")))
    return _with_component(rows, paired_bucket) \
        .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"),
                "component_id")


def _with_component(rows: DataFrame, paired_bucket: int) -> DataFrame:
    prints = rows.groupBy("f").agg(F.min("id").alias("least"))
    found = components(links(prints.select("f"), paired_bucket))
    prints = prints.join(found, prints["f"] == found["node"], "left") \
        .select("f", "least", F.coalesce("component", "f").alias("component"))
    least = prints.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(prints.join(least, "component").select("f", "component", "component_id"), "f")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id.

    Of rows that repeat an id, or that have none, one stays as well.
    """
    row, print_ = free_name(docs, "row"), free_name(docs, "print")
    marked = settle(docs.select("*", F.monotonically_increasing_id().alias(row),
                                fingerprint(shingle)(F.col(text_col)).alias(print_)))
    rows = marked.select(F.col(id_col).alias("id"), F.col(row).alias("row"), F.col(print_).alias("f"))
    first = _with_component(rows, paired_bucket).groupBy("component") \
        .agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first")) \
        .select(F.col("first.row").alias("kept"))
    return marked.join(first, marked[row] == first["kept"], "left_semi").select(docs.columns)
