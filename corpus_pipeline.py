"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before it kept, is written as Parquet to the shared checkpoint folder
and read again from there, so that a stage that is lost or stopped can run anew by itself.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.common import stored
from starmart.llm.exact_dedup import drop_exact_duplicates
from starmart.llm.jaccard_join import drop_similar_documents
from starmart.llm.jobs import SOURCE_WEIGHTS, held_out, table
from starmart.llm.language_id import drop_unknown_languages, train
from starmart.llm.mixing import mixed_documents
from starmart.llm.packing import packed_documents


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents without letters and those unlike every learned language."""
    return drop_unknown_languages(docs, train(docs.where(~held_out())))


def different_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word n-grams, 80% in common."""
    return drop_similar_documents(docs, words=5, percent=80)


def weighted_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and cut documents so that the sources have their target weights."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 1,024."""
    return packed_documents(docs, with_ids=True)


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", different_texts),
    ("near-duplicate removal", dissimilar_texts),
    ("source mixing", weighted_sources),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
