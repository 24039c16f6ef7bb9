"""Token ids on disk: one zstandard frame per document, a shared dictionary and an offset index.

A store is a folder with two Parquet tables.  ``dictionary`` has one row: the
hash and bytes of a compression dictionary trained on serialized ids.
``blocks`` has rows of many documents: ``shard`` and ``block`` order them,
``doc_ids`` and ``ends`` are the offset index into ``payload``, where each
document is a frame of its own, and ``dictionary`` names the dictionary.  Any
document can be read alone.  Parquet makes the files reachable through every
store that Spark can write to, and a lost executor's files are written anew.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.word_encoder import encoder_for, tokenizer_json
from tidewater.llm.words import text_slices
from tidewater.session import checkpoint_root, read_table

# Documents, and characters of each, on which the compression dictionary is trained.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARACTERS = 10_000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20


def _frames(texts: list[bytes | None], definition: str, end_id: int) -> list[bytes]:
    """Each text's ids and the end id, serialized as little-endian 16-bit integers if all fit, else 32-bit."""
    encoder = encoder_for(definition)
    narrow = max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
    last = np.array([end_id], "<u4").tobytes()
    wide = [ids + last for ids in encoder.encode(texts)]
    return [np.frombuffer(ids, "<u4").astype("<u2").tobytes() for ids in wide] if narrow else wide


def _train_dictionary(docs: DataFrame, definition: str, end_id: int) -> bytes:
    """A dictionary from a fixed number of documents, chosen by hash, so that reruns agree.

    Of a long text it sees a part at a hashed position.  Only keys of documents are
    sorted; the driver gets no more than the sampled parts.  The ids of very small
    corpora serve as the dictionary themselves; this only changes the size of files.
    """
    import zstandard

    keyed = docs.select("text", F.xxhash64("doc_id", "text").alias("key"))
    chosen = keyed.select("key").distinct().orderBy("key").limit(SAMPLE_DOCUMENTS)
    start = F.pmod("key", F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1) + 1
    part = F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARACTERS))
    rows = keyed.join(F.broadcast(chosen), "key").groupBy("key").agg(F.first(part).alias("text")).orderBy("key").collect()
    samples = _frames([(r.text or "").encode() for r in rows], definition, end_id)
    joined = b"".join(samples)
    if len(joined) < 20 * DICTIONARY_BYTES:
        return joined[-DICTIONARY_BYTES:]
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def write_token_store(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 1) -> None:
    """Encode every text, append ``end_id`` and write the store in ascending doc_id order.

    ``folder`` must not exist.  Null and empty texts hold the end id alone; rows
    with a null doc_id come first, repeated ids stay next to each other.  Texts
    are encoded without special tokens.  Further columns are ignored.
    """
    definition = tokenizer_json(tokenizer)
    dictionary = _train_dictionary(docs, definition, end_id)
    name = hashlib.sha256(dictionary).hexdigest()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compressor = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary))
        shard = TaskContext.get().partitionId()
        for block, batch in enumerate(text_slices(batches, limit=BLOCK_BYTES)):
            serialized = _frames(batch.column("text").cast(pa.binary()).to_pylist(), definition, end_id)
            width = 2 if encoder_for(definition).tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
            frames = [compressor.compress(ids) for ids in serialized]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()),
                "block": pa.array([block], pa.int32()),
                "dictionary": [name],
                "id_bytes": pa.array([width], pa.int32()),
                "n_tokens": pa.array([sum(map(len, serialized)) // width], pa.int64()),
                "doc_ids": pa.array([batch.column("doc_id")], pa.list_(pa.int64())),
                "ends": pa.array([np.cumsum([len(f) for f in frames])], pa.list_(pa.int64())),
                "payload": pa.array([b"".join(frames)], pa.binary()),
            })

    schema = (
        "shard int, block int, dictionary string, id_bytes int, n_tokens long, "
        "doc_ids array<long>, ends array<long>, payload binary"
    )
    spark = docs.sparkSession
    spark.createDataFrame([(name, dictionary)], "name string, bytes binary").write.parquet(f"{folder}/dictionary")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, schema).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_store(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers.  With ``doc_ids``, only frames
    of these documents are read and decompressed.
    """
    dictionary = spark.read.parquet(f"{folder}/dictionary").first()
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per shard, so the running total over shards is small.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))
    within = blocks.select(
        "shard", "block", (F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_tokens")).alias("skip")
    )
    starts = within.join(shards, "shard").select("shard", "block", (F.col("base") + F.col("skip")).alias("start"))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.filter(F.arrays_overlap("doc_ids", F.lit(list(wanted))))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary.bytes))
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                if block["dictionary"].as_py() != dictionary.name:
                    raise ValueError(f"a block needs dictionary {block['dictionary']}, the store has {dictionary.name}")
                payload = memoryview(block["payload"].as_buffer())
                width, start, begin, out = block["id_bytes"].as_py(), block["start"].as_py(), 0, []
                for doc_id, end in zip(block["doc_ids"].as_py(), block["ends"].as_py()):
                    frame, begin = payload[begin:end], end
                    size = zstandard.frame_content_size(frame) // width
                    if wanted is None or doc_id in wanted:
                        ids = np.frombuffer(opener.decompress(frame), f"<u{width}").astype("<u4").tobytes()
                        out.append((doc_id, start, size, ids))
                    start += size
                if out:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["doc_id", "start", "n_tokens", "ids"])

    return (
        blocks.drop("n_tokens").join(starts, ["shard", "block"])
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
    )


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``documents`` table to a new token store in the shared folder and digest what it holds."""
    folder = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4()}"
    write_token_store(read_table(spark, data_dir, "documents"), folder)
    return read_token_store(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
