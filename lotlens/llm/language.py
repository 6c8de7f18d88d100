"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of four-letter sequences, kept as sorted arrays of hashes. A text
goes to the language whose model codes it in the fewest nats per letter. Texts kept out of the
fit calibrate how sure a lead makes and above which cross-entropy a text is no known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.llm.text_arrays import column_bytes, mix, pieces

ORDER = 4
#: Letters that a language's alphabet is taken to have, for the chance of an unseen one.
ALPHABET = 1000
UNKNOWN = "und"
_STEPS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x30000)] + [False])


def _letters(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of lower-case letters with single blanks between words; rows' starts and numbers.

    Each row begins with blanks for the contexts of its first letters.
    """
    values, bounds = column_bytes(pc.utf8_lower(texts))
    for text, starts, rows in pieces(values, bounds):
        codes = np.frombuffer(text.tobytes().decode(errors="replace").encode("utf-32-le"), dtype=np.uint32)
        first = np.cumsum((text & 0xC0) != 0x80)[starts] - 1 if len(starts) else starts
        letter = _is_letter()[np.minimum(codes, 0x30000)]
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        keep[first] = True
        codes = np.where(letter, codes, 32)
        start = np.cumsum(keep)[first] - 1
        codes = np.insert(codes[keep], np.repeat(start, ORDER - 1), 32)
        yield codes.astype(np.uint64), start + np.arange(len(start)) * (ORDER - 1), rows


def _grams(codes: np.ndarray, size: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Hash of the ``size`` code points that end at places from ``ORDER - 1`` on, all or those in ``at``."""
    end = len(codes)
    return mix(sum(codes[ORDER - 1 - back:end - back][at] * _STEPS[back] for back in range(size)) + np.uint64(size))


def _counted(codes: np.ndarray) -> np.ndarray:
    """Places whose letter counts: all but a blank after a blank, as before a row."""
    return (codes[ORDER - 1:] != 32) | (codes[ORDER - 2:-1] != 32)


def fit_one(texts: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each order: sorted grams with their discounted chance, sorted contexts with their back-off weight."""
    parts: list[list[np.ndarray]] = [[] for _ in range(ORDER + 1)]
    contexts: list[list[np.ndarray]] = [[] for _ in range(ORDER + 1)]
    for codes, _, _ in _letters(texts):
        some = _counted(codes)
        for size in range(1, ORDER + 1):
            parts[size].append(_grams(codes, size)[some])
            before = np.concatenate([[np.uint64(32)], codes[:-1]])
            contexts[size].append(_grams(before, size - 1)[some] if size > 1 else np.zeros(some.sum(), np.uint64))
    tables = {}
    longer = None
    for size in range(ORDER, 0, -1):
        grams, context = np.concatenate(parts[size]), np.concatenate(contexts[size])
        if longer is None:
            keys, first, counts = np.unique(grams, return_index=True, return_counts=True)
        else:  # lower orders count the different letters a gram follows, not how often it occurs
            keys, first, counts = np.unique(grams[longer], return_index=True, return_counts=True)
            first = longer[first]
        longer = first
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
        owners, place = np.unique(context[first], return_inverse=True)
        total = np.bincount(place, counts)
        tables[size] = keys, (counts - discount) / total[place], owners, discount * np.bincount(place) / total
    return tables


@dataclass(frozen=True)
class LanguageModels:
    """The models of all languages, joined: for each order, sorted hashes and a column per language."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    sharpness: float = 30.0
    limits: np.ndarray | None = None

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per letter of each text under each language, and the number of letters."""
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts), dtype=np.int64)
        for codes, starts, rows in _letters(texts):
            some = np.flatnonzero(_counted(codes))
            grams = _grams(codes, ORDER)[some]
            # equal grams share the first place that their hash's slot was filled from
            slot = (grams >> np.uint64(44)).astype(np.int64)
            owner = np.zeros(1 << 20, dtype=np.int64)
            owner[slot] = np.arange(len(grams))
            place = owner[slot]
            alone = np.flatnonzero(grams[place] != grams)
            place[alone] = alone
            first = np.zeros(len(grams), dtype=bool)
            first[place] = True
            number = np.cumsum(first) - 1
            cost = self._cost(codes, some[first])[number[place]]
            edges = np.searchsorted(some, starts)
            filled = np.diff(np.r_[edges, len(some)]) > 0
            if filled.any():
                total[rows[filled]] += np.add.reduceat(cost, edges[filled], axis=0)
                letters = codes[ORDER - 1:][some] != 32
                count[rows[filled]] += np.add.reduceat(letters, edges[filled], dtype=np.int64)
        return total / np.maximum(count, 1)[:, None], count

    def _cost(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Negative log chance of the letters at some places, for each language."""
        chance = np.full((len(at), len(self.languages)), 1 / ALPHABET)
        before = np.concatenate([[np.uint64(32)], codes[:-1]])
        for size in range(1, ORDER + 1):
            context = _grams(before, size - 1, at) if size > 1 else np.zeros(len(at), np.uint64)
            seen, weight = _look_up(self.contexts[size - 1], context, 1.0)
            chance = weight * chance + _look_up(self.grams[size - 1], _grams(codes, size, at), 0.0)[1] * seen
        return -np.log(chance)


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float):
    hashes, values = table
    at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    seen = (hashes[at] == keys)[:, None]
    return seen, np.where(seen, values[at], missing)


def _join(languages: list[str], models: list[dict]) -> LanguageModels:
    def joined(size: int, kind: int, missing: float):
        keys = np.unique(np.concatenate([m[size][kind] for m in models]))
        values = np.full((len(keys), len(models)), missing)
        for i, m in enumerate(models):
            values[np.searchsorted(keys, m[size][kind]), i] = m[size][kind + 1]
        return keys, values
    return LanguageModels(languages, [joined(s, 0, 0.0) for s in range(1, ORDER + 1)],
                          [joined(s, 2, 1.0) for s in range(1, ORDER + 1)])


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        sample: int = 500, longest: int = 20_000) -> LanguageModels | None:
    """Fit on at most ``sample`` texts of each language, of at most ``longest`` characters.

    They are taken by a hash of the id. Four fifths fit the models, each language's in a task of
    its own; the rest calibrates. Rows with a null id, text or language take no part; without
    any others there are no models.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .dropna().where(F.length("text").between(1, longest) & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= sample)
    rows = rows.join(chosen, ["id", "lang"]).select("lang", "text", (F.col("turn") % 5 == 0).alias("calibrates"))

    def fitted(table: pa.Table) -> pa.Table:
        out = []
        for size, arrays in fit_one(table["text"].combine_chunks()).items():
            out.append({"lang": table["lang"][0].as_py(), "size": size,
                        "arrays": [a.tobytes() for a in arrays]})
        return pa.Table.from_pylist(out, pa.schema([("lang", pa.string()), ("size", pa.int32()),
                                                    ("arrays", pa.list_(pa.binary()))]))

    parts = rows.where("not calibrates").groupBy("lang") \
        .applyInArrow(fitted, "lang string, size int, arrays array<binary>").collect()
    if not parts:
        return None
    languages = sorted({p.lang for p in parts})
    tables: list[dict] = [{} for _ in languages]
    for p in parts:
        tables[languages.index(p.lang)][p["size"]] = [
            np.frombuffer(a, dtype=t) for a, t in zip(p.arrays, ("<u8", "<f8", "<u8", "<f8"))]
    models = _join(languages, tables)
    held = rows.where("calibrates").select("lang", "text").toArrow()
    return _calibrated(models, held["text"].combine_chunks(), held["lang"].to_pylist()) if len(held) else models


def _calibrated(models: LanguageModels, texts: pa.Array, languages: list[str]) -> LanguageModels:
    """Sharpness under which held-out languages are likeliest, and each language's usual limit."""
    costs, _ = models.cross_entropies(texts)
    known = np.array([l in models.languages for l in languages])
    true = np.array([models.languages.index(l) if l in models.languages else 0 for l in languages])
    costs, true = costs[known], true[known]
    if not len(costs):
        return models
    best = min((float(-np.log(_chances(costs, s)[np.arange(len(true)), true] * 0.99 + 1e-3).mean()), s)
               for s in (1.0, 3.0, 10.0, 30.0, 100.0))[1]
    own = costs[np.arange(len(true)), true]
    limits = np.array([own[true == i].mean() + 4 * own[true == i].std() + 0.5 if (true == i).any() else np.inf
                       for i in range(len(models.languages))])
    return LanguageModels(models.languages, models.grams, models.contexts, best, limits)


def _chances(costs: np.ndarray, sharpness: float) -> np.ndarray:
    lead = np.exp(-sharpness * (costs - costs.min(axis=1, keepdims=True)))
    return lead / lead.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, models: LanguageModels | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score, cross_entropy, known`` for each row.

    ``lang_pred`` is the best language, ``score`` the calibrated chance that it is right, and
    ``known`` false if its cross-entropy is beyond the language's limit. Null texts and texts without
    letters are ``und`` with score zero.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double,cross_entropy:double,known:boolean>")
    def best(texts: pa.Array) -> pa.Array:
        if models is None:
            costs, letters = np.zeros((len(texts), 1)), np.zeros(len(texts), dtype=np.int64)
        else:
            costs, letters = models.cross_entropies(texts)
        names = np.array([*(models.languages if models else [UNKNOWN]), UNKNOWN], dtype=object)
        winner = np.argmin(costs, axis=1)
        cost = costs[np.arange(len(texts)), winner]
        score = _chances(costs, models.sharpness if models else 1.0).max(axis=1, initial=0)
        known = cost <= models.limits[winner] if models and models.limits is not None else letters > 0
        none = letters == 0
        return pa.StructArray.from_arrays(
            [pa.array(names[np.where(none, len(names) - 1, winner)], pa.string()),
             pa.array(np.where(none, 0.0, score)), pa.array(cost, mask=none), pa.array(known & ~none)],
            names=["lang_pred", "score", "cross_entropy", "known"])

    return docs.select(F.col(id_col), best(F.col(text_col)).alias("best")).select(id_col, "best.*")
