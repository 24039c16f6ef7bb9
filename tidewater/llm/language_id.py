"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import text_slices
from tidewater.session import read_table

# N-grams in a profile; a missing one counts as this far out of place.
PROFILE_SIZE = 400
UNKNOWN = "und"
_BITS = np.uint64(21)
_letters: list[np.ndarray] = []


def _is_letter(points: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.array([chr(i).isalpha() for i in range(1 << 16)]))
    letter = _letters[0][np.minimum(points, 0xFFFF)]
    for point in np.unique(points[points > 0xFFFF]).tolist():
        letter |= (points == point) if chr(point).isalpha() else False
    return letter


def _grams(text: str | None) -> np.ndarray:
    """Codes of all 1-, 2- and 3-grams of letters, lower-cased; a word's edge counts as a letter next to it."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    chars = np.zeros(len(points) + 2, np.uint64)
    chars[1:-1] = np.where(_is_letter(points), points, 0)
    solid = chars > 0
    chars, solid = (x[solid | np.concatenate(([True], solid[:-1]))] for x in (chars, solid))
    pairs = (chars[:-1] << _BITS) | chars[1:]
    triples = (pairs[:-1] << _BITS) | chars[2:]
    return np.concatenate((chars[solid], pairs | np.uint64(1 << 63), triples[solid[1:-1]])) if solid.any() else chars[:0]


def _ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent grams, ties by code."""
    found, counts = np.unique(grams, return_counts=True)
    if len(found) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        found, counts = found[counts >= least], counts[counts >= least]
    return found[np.argsort(-counts, kind="stable")][:size]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """The most frequent n-grams of every language: ``lang``, ``gram`` and ``rank`` from 0.

    All whole texts with a non-null ``lang`` count.  Each task adds up its own
    documents first.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in text_slices(batches):
            fresh = defaultdict(list)
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                fresh[lang].append(_grams(text))
            for lang, parts in fresh.items():
                grams, counts = np.unique(np.concatenate(parts), return_counts=True)
                if lang in known:
                    grams, at = np.unique(np.concatenate((known[lang][0], grams)), return_inverse=True)
                    counts = np.bincount(at, np.concatenate((known[lang][1], counts)), len(grams))
                known[lang] = grams, counts
        for lang, (grams, counts) in known.items():
            columns = [pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    counts = (
        docs.filter("lang IS NOT NULL").select("text", "lang")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(order) - 1).filter(F.col("rank") < size).select("lang", "gram", "rank")


def identify_languages(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to all columns of ``docs``; only ``text`` decides.

    A text's most frequent n-grams are compared with each profile.  The distance
    is the sum over them of how far each is out of place; the nearest profile
    wins, ties go to the smaller name.  The score is one minus the distance's
    share of the largest possible one.  Texts that are null or hold no letter
    get ``und`` and 0, and so do all texts if nothing was learned.  The profiles
    reach the tasks whole: ``size`` rows for each language.
    """
    rows = profiles.collect()
    names = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], np.int64).view(np.uint64))
    ranks = np.full((len(names), len(grams) + 1), size, np.int32)
    for r in rows:
        ranks[names.index(r.lang), np.searchsorted(grams, np.array([r.gram], np.int64).view(np.uint64)[0])] = r.rank

    def predict(text: str | None) -> tuple[str, float]:
        found = _ranked(_grams(text), size)
        if not len(found) or not names:
            return UNKNOWN, 0.0
        at = np.searchsorted(grams, found)
        at[grams[np.minimum(at, len(grams) - 1)] != found] = len(grams)
        there = ranks[:, at]
        away = np.where(there == size, size, np.abs(there - np.arange(len(found)))).sum(1)
        best = int(away.argmin())
        return names[best], float(1 - away[best] / (size * len(found)))

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            langs, scores = zip(*map(predict, batch.column("text").to_pylist()))
            columns = [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields]
    return kept.mapInArrow(identify, ", ".join([*fields, "lang_pred string", "score double"]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: a quarter of all, chosen by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all ``documents``, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.filter(~held_out(F.col("doc_id"))))
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify_languages(texts, profiles).drop("text")
