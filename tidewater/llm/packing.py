"""Order-preserving packing of documents into fixed-length training sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.word_encoder import encoder_for, tokenizer_json
from tidewater.llm.words import text_slices
from tidewater.session import read_table

# Padding, in tokens, that a cut at a sentence end or inside a sentence is worth.
SENTENCE_CUT = 4
FORCED_CUT = 64
# Sequences planned together; only the last one of a partition is left short.
SEQUENCES_AT_ONCE = 64
SHORTEST_UNPADDED = 64


def choose_cuts(ends: list[int], costs: list[float], window: int) -> list[int]:
    """Positions among ``ends`` at which to end sequences, the last one included.

    ``ends`` ascend from above 0 by at most ``window``.  A sequence costs its
    padding up to ``window``, none if its length is a power of two, plus the
    cost of its end.  The cheapest start of each sequence comes from a queue
    that keeps its candidates in ascending order of cost.
    """
    places = np.array([0, *ends])
    exact: dict[int, list[int]] = {}
    length = SHORTEST_UNPADDED
    while length < window:
        before = np.searchsorted(places, places - length)
        for j in np.flatnonzero(places[before] == places - length).tolist():
            exact.setdefault(j, []).append(int(before[j]))
        length *= 2
    total, back = [0.0] * len(places), [0] * len(places)
    queue: deque[tuple[float, int, int]] = deque()
    before = 0
    for j, (end, cost) in enumerate(zip(ends, costs), 1):
        value = total[j - 1] + before
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, before, j - 1))
        while queue[0][1] < end - window:
            queue.popleft()
        best, start = queue[0][0] + window - end, queue[0][2]
        for i in exact.get(j, ()):
            if total[i] < best:
                best, start = total[i], i
        total[j], back[j], before = best + cost, start, end
    cuts, j = [], len(ends)
    while j:
        cuts.append(ends[j - 1])
        j = back[j]
    return cuts[::-1]


class _Stream:
    """The documents of one partition that are not packed yet."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.documents: deque[list] = deque()  # doc_id, position in the document, its length, ids from there on
        self.ends: list[int] = []
        self.costs: list[float] = []
        self.size = 0
        self.sequences = TaskContext.get().partitionId() << 33

    def _end(self, at: int, cost: float) -> None:
        last = self.ends[-1] if self.ends else 0
        while at - last > self.window:
            last += self.window
            self.ends.append(last)
            self.costs.append(FORCED_CUT)
        self.ends.append(at)
        self.costs.append(cost)

    def add(self, doc_id: int | None, ids: bytes, sentences: list[int]) -> None:
        length = len(ids) // 4
        for at in sentences:
            if 0 < at < length - 1:
                self._end(self.size + at, SENTENCE_CUT)
        self.size += length
        self._end(self.size, 0)
        self.documents.append([doc_id, 0, length, ids])

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of all full sequences; with ``last``, of everything."""
        if not self.size:
            return []
        cuts, pieces, begin = choose_cuts(self.ends, self.costs, self.window), [], 0
        for cut in cuts if last else cuts[:-1]:
            offset = 0
            while offset < cut - begin:
                piece = self.documents[0]
                doc_id, start, length, ids = piece
                taken = min(length - start, cut - begin - offset)
                pieces.append((doc_id, start, taken, ids[4 * start : 4 * (start + taken)], length, self.sequences, offset))
                piece[1] += taken
                offset += taken
                if piece[1] == length:
                    self.documents.popleft()
            self.sequences += 1
            begin = cut
        keep = int(np.searchsorted(self.ends, begin, side="right"))
        self.ends, self.costs = [e - begin for e in self.ends[keep:]], self.costs[keep:]
        self.size -= begin
        return pieces


def pack_documents(docs: DataFrame, window: int = 4096, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Pack every document's token ids, each followed by ``end_id``, into sequences of at most ``window``.

    Documents keep the order in which they are read, and nothing is shuffled.
    Sequences end at document or sentence ends; only a longer sentence is cut
    inside.  Returns one row per piece: ``doc_id``, ``start`` (position in the
    document), ``length``, ``ids`` (little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (position in the sequence).
    Null and empty texts hold the end id alone; null and repeated ids are
    packed like others.  Further columns are ignored.
    """
    definition = tokenizer_json(tokenizer)
    fields = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.binary() if f == "ids" else pa.int64() for f in fields]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stream, close = encoder_for(definition), _Stream(window), np.array([end_id], "<u4").tobytes()
        ends = encoder.sentence_ends()

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            if pieces := stream.pack(last):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], fields)

        for batch in text_slices(batches, limit=1 << 20):
            encoded = encoder.encode(batch.column("text").cast(pa.binary()).to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                sentences = (np.flatnonzero(ends[np.frombuffer(ids, "<u4")]) + 1).tolist()
                stream.add(doc_id, ids + close, sentences)
                if stream.size > window * SEQUENCES_AT_ONCE:
                    yield from packed(False)
        yield from packed(True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, ", ".join(f"{f} {'binary' if f == 'ids' else 'long'}" for f in fields)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of the ``documents`` lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
