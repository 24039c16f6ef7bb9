"""Removal of passages that occur earlier in the corpus, found with an FM-index per shard.

A window is a number of consecutive words.  Each window is named by its smallest
word group, so equal windows have equal names wherever they stand, and
consecutive windows with one name form a run.  Names spread the runs over
shards.  Equal runs are merged before they move.  Each shard builds an FM-index
over the different runs of its names, streams their windows through it, and
reports those that start earlier elsewhere.  A passage that stands in very many
different surroundings gives one name more runs than an index can hold; the
windows of such names are spread by a code of all their words instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.fm_index import FmIndex
from tidewater.llm.words import BACK, STEP, hash_runs, hash_words, mix, powers_of, text_slices
from tidewater.session import cut_lineage, read_table

# Words in the group that names a window.
NAME_WORDS = 5
# Words that one index holds before the next one starts, and the most of one name.
INDEX_WORDS = 1 << 21


def _least_ahead(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` consecutive values."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _runs(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows: ``name``, ``run`` (a code of all its words), ``doc_id``, ``start`` and ``windows``.

    ``echo`` tells that the naming word group occurs more than once in the run,
    without which a window can't repeat inside it.
    """
    span = window - NAME_WORDS + 1

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            codes, first = hash_words(batch.column("text"))
            if len(codes) < window:
                continue
            groups = hash_runs(codes, NAME_WORDS)
            names = _least_ahead(groups, span)
            at = np.arange(len(names))
            row = np.searchsorted(first, at, side="right") - 1
            whole = at + window <= first[row + 1]
            at, row, names = at[whole], row[whole], names[whole]
            if not len(at):
                continue
            fresh = np.concatenate(([True], (names[1:] != names[:-1]) | (row[1:] != row[:-1])))
            begin = np.flatnonzero(fresh)
            count = np.diff(np.append(begin, len(at)))
            start, row = at[begin], row[begin]
            named = sum(
                (k < count + span - 1) & (groups[np.minimum(start + k, len(groups) - 1)] == names[begin]) for k in range(2 * span)
            )
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes * powers_of(STEP, len(codes)), out=sums[1:])
            end = start + count + window - 1
            run = mix((sums[end] - sums[start]) * powers_of(BACK, len(codes))[start] + count.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names[begin].view(np.int64)),
                    pa.array(run.view(np.int64)),
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array((start - first[row]).astype(np.int32)),
                    pa.array(count.astype(np.int32)),
                    pa.array((named > 1) | (count > span)),
                ],
                ["name", "run", "doc_id", "start", "windows", "echo"],
            )

    schema = "name long, run long, doc_id long, start int, windows int, echo boolean"
    return docs.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInArrow(find, schema)


def _run_words(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Add to ``runs`` their word codes, read from the texts."""
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("name", "start", "windows")).alias("runs"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            batch = batch.filter(batch.column("runs").is_valid())
            codes, first = hash_words(batch.column("text"))
            lists = batch.column("runs")
            runs = lists.flatten()
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            start, count = (runs.field(k).to_numpy().astype(np.int64) for k in (1, 2))
            begin = first[row] + start
            parts = [codes[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + count + window - 1).tolist())]
            columns = [runs.field(0), batch.column("doc_id").take(pa.array(row)), runs.field(1), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["name", "doc_id", "start", "words"])

    # A left join, as for the final texts, so that Spark moves the texts once for both.
    return (
        docs.select("doc_id", "text").join(wanted, "doc_id", "left")
        .mapInArrow(cut, "name long, doc_id long, start int, words binary")
    )


def _earlier_elsewhere(doc: np.ndarray, start: np.ndarray, words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Index the given runs and search all their windows: run and offset of those that start earlier elsewhere."""
    sizes = np.array([len(w) // 8 for w in words])
    known, symbols = np.unique(np.frombuffer(b"".join(words), np.uint64), return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # A zero after each run keeps matches inside runs.
    begin = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum()) + len(sizes), np.int64)
    offset = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = begin[owner] + offset
    text[place] = symbols + 1
    order = np.full(len(text), np.iinfo(np.int64).max)
    order[place] = (np.unique(doc, return_inverse=True)[1][owner].astype(np.int64) << 32) + start[owner] + offset
    index = FmIndex(text, len(known) + 1, window)
    by_suffix = np.append(order[index.suffixes], np.iinfo(np.int64).max)
    heads = np.flatnonzero(offset + window <= sizes[owner])
    found = []
    for some in np.array_split(heads, len(heads) // (1 << 17) + 1):
        low, high = index.search(text[place[some][:, None] + np.arange(window)], least=2)
        some, low, high = (x[high > low] for x in (some, low, high))
        # Equal windows have one range, and ranges of different windows are apart.
        low, first, back = np.unique(low, return_index=True, return_inverse=True)
        least = np.minimum.reduceat(by_suffix, np.stack((low, high[first]), 1).ravel())[::2] if len(low) else low
        found.append(some[least[back] < order[place[some]]])
    hits = np.concatenate(found)
    return owner[hits], offset[hits]


def _search_shards(runs: DataFrame, window: int) -> DataFrame:
    """Ranges (doc_id, first, last) of words in windows that start earlier in another run of their name."""

    def report(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        doc, start = (table.column(k).to_numpy() for k in ("doc_id", "start"))
        owner, offset = _earlier_elsewhere(doc, start, table.column("words").to_pylist(), window)
        joined = (owner[1:] == owner[:-1]) & (offset[1:] == offset[:-1] + 1)
        begin, end = np.concatenate(([True], ~joined)), np.concatenate((~joined, [True]))
        if not len(owner):
            begin = end = np.zeros(0, bool)
        first, last = start[owner[begin]] + offset[begin], start[owner[end]] + offset[end] + window
        columns = [doc[owner[begin]], first.astype(np.int32), last.astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "first", "last"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if size >= INDEX_WORDS * 8:
                names = batch.column("name").to_numpy()
                same = int(np.searchsorted(names, held[-1].column("name")[-1].as_py(), side="right"))
                if same < batch.num_rows:
                    yield report([*held, batch.slice(0, same)])
                    held, size, batch = [], 0, batch.slice(same)
            held.append(batch)
            size += batch.column("words").nbytes
        if held:
            yield report(held)

    return runs.repartition("name").sortWithinPartitions("name").mapInArrow(search, "doc_id long, first int, last int")


def _search_windows(runs: DataFrame, window: int) -> DataFrame:
    """The same ranges as ``_search_shards``, one for each window, without bringing the runs of a name together."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words").to_pylist()
            if not words:
                continue
            sizes = np.array([len(w) // 8 for w in words])
            codes = hash_runs(np.frombuffer(b"".join(words), np.uint64), window)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = np.flatnonzero(offset + window <= sizes[owner])
            start = batch.column("start").to_numpy()[owner[at]] + offset[at]
            columns = [pa.array(codes[at].view(np.int64)), batch.column("doc_id").take(pa.array(owner[at])), pa.array(start.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["code", "doc_id", "start"])

    windows = cut_lineage(runs.mapInArrow(cut, "code long, doc_id long, start int"))
    place = F.struct("doc_id", "start")
    repeated = windows.groupBy("code").agg(F.min(place).alias("origin"), F.count("*").alias("places")).filter("places > 1")
    return (
        windows.join(repeated, "code").filter(place != F.col("origin"))
        .select("doc_id", F.col("start").alias("first"), (F.col("start") + window).alias("last"))
    )


def repeated_ranges(docs: DataFrame, window: int = 20) -> DataFrame:
    """Word ranges to remove: ``doc_id``, ``first`` and ``last`` (exclusive); ranges may overlap."""
    name = Window.partitionBy("name")
    groups = cut_lineage(
        _runs(docs, window).groupBy("name", "run").agg(
            F.min(F.struct("doc_id", "start")).alias("origin"),
            (F.count("*") > 1).alias("several"),
            F.max("windows").alias("windows"),
            F.max("echo").alias("echo"),
        )
        .withColumn("varied", F.max("echo").over(name) | (F.count("*").over(name) > 1))
        .withColumn("crowded", F.sum(F.col("windows") + window - 1).over(name) > INDEX_WORDS)
        .filter("several OR varied")
    )
    origins = groups.filter("varied").select("name", "origin.*", "windows", "crowded")
    partly = _search_shards(_run_words(docs, origins.filter("NOT crowded"), window), window)
    crowded = origins.filter("crowded")
    if not crowded.isEmpty():
        partly = partly.union(_search_windows(_run_words(docs, crowded, window), window))
    copied = (
        _runs(docs, window).join(groups.filter("several").select("name", "run", "origin"), ["name", "run"])
        .filter((F.col("doc_id") != F.col("origin.doc_id")) | (F.col("start") != F.col("origin.start")))
        .select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("windows") + window - 1).alias("last"))
    )
    return partly.union(copied)


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word that lies in a window whose words also start earlier.

    Earlier means a smaller doc_id, or an earlier word of the same document;
    ``doc_id`` must be unique.  All windows are judged on the input.  Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined
    by one space.  Null and empty texts have no words.  Rows with a null doc_id
    are returned unchanged.  Further columns are ignored.
    """
    ranges = repeated_ranges(docs, window).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            totals, removed, kept = [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("ranges").to_pylist()):
                words = (text or b"").split()
                total = len(words)
                if spans:
                    change = np.zeros(total + 1, np.int64)
                    np.add.at(change, [s["first"] for s in spans], 1)
                    np.add.at(change, [s["last"] for s in spans], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                totals.append(total)
                removed.append(total - len(words))
                kept.append(b" ".join(words))
            columns = [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return (
        docs.select("doc_id", "text").join(ranges, "doc_id", "left")
        .mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each of the ``documents`` without repeated passages, as a digest."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
