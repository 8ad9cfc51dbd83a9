"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept. ``run`` stores them as
Parquet in between, so a stage can be repeated without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.llm.languages import UNKNOWN, identify_languages, learn_languages
from casestar.llm.line_runs import drop_common_lines
from casestar.llm.mixing import draw_mix
from casestar.llm.near_duplicates import drop_near_duplicates
from casestar.llm.packing import pack_sequences, token_pieces
from casestar.llm.tokens import tokenizer_file
from casestar.session import new_run_folder
from casestar.sources.tables import read_table

SEQUENCE_TOKENS = 4096


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with text in a language.

    Those without any letter go, and those that letters at random explain better
    than any mixture of the known languages, such as encoded data. Where no
    document has a label to learn languages from, letters alone decide. NULL
    texts go; repeated rows are treated alike; an empty table stays empty.
    """
    model = learn_languages(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, model).where((F.col("lang_pred") != UNKNOWN) & ~F.col("is_noise")).select(*docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources get their shares."""
    return draw_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in the training sequences."""
    return pack_sequences(token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("language", in_known_language),
    ("common lines", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``."""
    docs, work = read_table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
