"""A training corpus from raw documents.

Poor documents go, then exact copies, near copies and documents that hold benchmark passages; what is
left is mixed to the target weights of its sources. Each stage is written to the session's shared folder
and read again by the next one, so that a lost executor repeats the work of one stage at most.

Every stage but the last returns the columns it was given. The last one adds `taken`, the number of words
that the mix takes of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.llm.decontamination import drop_contaminated
from tierhouse.llm.exact_dedup import drop_copies
from tierhouse.llm.mixing import mixed_documents
from tierhouse.llm.near_duplicates import drop_near_duplicates
from tierhouse.llm.quality import drop_poor
from tierhouse.session import new_run_id, shared_folder
from tierhouse.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return drop_poor(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the weighted mix."""
    return mixed_documents(docs)


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{new_run_id()}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
