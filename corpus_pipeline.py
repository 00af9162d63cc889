"""Prepare a document corpus for training: keep known languages, remove copies, mix sources, encode.

Every stage works on all documents the one before it kept, and its result is
written before the next one reads it. Rows are therefore told apart by their place
in the files, and no stage keeps a copy of the texts. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm.exact_dedup import without_equal_texts
from lakeshore.llm.language_id import in_known_languages, learn_languages
from lakeshore.llm.mixing import mixed_documents
from lakeshore.llm.near_dedup import without_near_duplicates
from lakeshore.llm.piece_lattice import encoded_documents, piece_model
from lakeshore.llm.storage import ROW, numbered_in_place, saved


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn languages from the labelled documents and drop those whose language cannot be told."""
    return in_known_languages(docs, learn_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that differ only in white space."""
    return without_equal_texts(numbered_in_place(docs)).drop(ROW)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return without_near_duplicates(numbered_in_place(docs)).drop(ROW)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents up to each source's target, some of them several times, in shuffled shards."""
    return mixed_documents(numbered_in_place(docs)).drop(ROW)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix: the ids of every document, and its likeliest segmentations for training with varied ones."""
    return encoded_documents(docs, piece_model(spark))


STAGES = [
    ("known languages", known_languages),
    ("distinct texts", distinct_texts),
    ("distinct contents", distinct_contents),
    ("source mix", source_mix),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs = saved(docs, name.replace(" ", "-"))
    return docs
