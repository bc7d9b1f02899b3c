"""From raw documents to training ids: the stages of a text corpus, in order.

Each stage takes (spark, docs, tables_dir) and returns what the next one reads;
between stages the documents are written as Parquet.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.llm.batches import stored
from jamsight.llm.decontamination import remove_benchmark_passages
from jamsight.llm.language_id import UNKNOWN, identify_languages
from jamsight.llm.near_documents import near_duplicate_groups
from jamsight.llm.personal_data import mask_personal_data
from jamsight.llm.piece_encoding import encode_pieces
from jamsight.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a letter; without labelled ones to learn from, their language stays unknown."""
    return identify_languages(docs, docs).where(
        (F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates; different texts may share an id.

    Documents without an id belong to no group; equal texts among them stay once.
    """
    named = docs.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        named = named.withColumn("number", F.col("doc_id"))
    else:
        named = stored(named.dropDuplicates(["doc_id", "text"]).sort("doc_id", "text").withColumn(
            "number", F.monotonically_increasing_id()), "numbered")
    first = near_duplicate_groups(named.select(F.col("number").alias("doc_id"), "text")).where("kept").select(
        F.col("doc_id").alias("number"))
    return (named.join(first, "number", "left_semi").select(*COLUMNS)
            .unionByName(docs.where("doc_id is null").dropDuplicates(["text"]).select(*COLUMNS)))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    return remove_benchmark_passages(docs, read_table(spark, folder, "benchmark")).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by the name of its kind."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def encode_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document, with the text that they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model_file).withColumnRenamed("decoded", "text").select(*COLUMNS, "ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("piece encoding", encode_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
