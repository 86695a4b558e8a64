"""From raw documents to shards of a training corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result
is stored and is the next stage's input.  All but the last return the columns
of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.llm.decontamination import find_contamination, remove_contaminated
from ridesnap.llm.jaccard_join import keep_one
from ridesnap.llm.language_id import identify, train
from ridesnap.llm.shared import read_table, stored
from ridesnap.llm.sharding import assign_shards
from ridesnap.llm.source_mixing import mix_sources


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is recognisably in one of the languages of the corpus.

    Texts without a letter go, and so do those that fit no language better
    than all others together, and those that are unlike the training texts of
    the language they fit best: foreign texts and random letters.  Where no
    document has a language label there is nothing to learn from, and all stay.
    """
    langs, model = train(docs)
    if not langs:
        return docs
    found = identify(docs, langs, model)
    return found.filter((F.col("lang_pred") != "und") & (F.col("score") >= 0.5)
                        & (F.col("fit") >= F.col("least_fit"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than 5 % comes from the benchmark."""
    return remove_contaminated(docs, find_contamination(docs, read_table(spark, data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources in their target proportions; a document may be repeated or left out."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the landed documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
