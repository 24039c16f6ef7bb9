"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of the tables.  All but the last return the columns of the
``documents`` table.  ``run`` writes every stage's result to the shared folder,
so a stage that fails can start again from its predecessor's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.language_id import UNKNOWN, identify_languages, learn_profiles
from tidewater.llm.line_dedup import drop_repeated_lines
from tidewater.llm.mixing import mix_sources
from tidewater.llm.near_duplicates import near_duplicate_groups
from tidewater.llm.packing import pack_documents
from tidewater.session import checkpoint_root, read_table


def name_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents in no recognizable language; a missing ``lang`` becomes the recognized one.

    Profiles are learned from the labelled documents.  Without any label, no
    language can be recognized, and only documents that hold no letter go.
    """
    named = identify_languages(docs, learn_profiles(docs))
    readable = (F.col("lang_pred") != UNKNOWN) | F.col("text").rlike("\\p{L}")
    lang = F.coalesce("lang", F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred")))
    return named.filter(readable).withColumn("lang", lang).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that occur earlier, and documents of which no other line is left."""
    left = drop_repeated_lines(docs).filter((F.col("n_removed") == 0) | F.col("text").rlike("\\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of every group of near duplicates; equal rows count once."""
    others = near_duplicate_groups(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop or repeat documents so that each source has its share of words."""
    return mix_sources(docs).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' token ids into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", name_languages),
    ("line deduplication", drop_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
