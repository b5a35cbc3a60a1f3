"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the
last return the columns of the documents table for the documents they keep.
run() stores the result of each stage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.decontamination import contained_items
from adpulse.llm.language import UNDETERMINED, identify_languages, learn_languages
from adpulse.llm.near_duplicates import similar_documents
from adpulse.llm.packing import cut_into_pieces, pack_pieces
from adpulse.llm.queries import learned_fold
from adpulse.llm.tokens import default_tokenizer_file
from adpulse.llm.toxicity import learn_toxicity, score_toxicity
from adpulse.session import broadcast_if_small, cut_lineage, new_work_dir
from adpulse.sources.tables import read_table


def _carried(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, so that no result takes the place of a column of the same name."""
    return docs.select("text", F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    weights = learn_toxicity(docs, read_table(spark, data_dir, "labels"), learned_fold(5))
    return score_toxicity(_carried(docs), weights).where(F.col("score") < 0.5).select("document.*")


def drop_without_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the known languages.

    Texts without letters go, and so do those whose characters are far less
    usual than the language's own. Short texts are given more leeway, since a
    number or two already make them unusual.
    """
    found = identify_languages(_carried(docs), learn_languages(docs, learned_fold(5)))
    usual = F.col("usual") >= -2.5 - 400 / F.greatest(F.length("text"), F.lit(1))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5) & usual).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Rows without a doc_id stay. Different documents that share a doc_id are
    told apart by their texts.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    named = keyed.where(F.col("doc_id").isNotNull())
    classes = similar_documents(named.select(F.col("_row").alias("doc_id"), "text")).where(F.col("links") > 0)
    classes = classes.select(F.col("doc_id").alias("_row"), "class_id").distinct()
    members = cut_lineage(named.select("_row", "doc_id").join(classes, "_row"))
    first = members.groupBy("class_id").agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    others = members.join(broadcast_if_small(first), "class_id").where(F.col("_row") != F.col("first._row"))
    kept = keyed.join(broadcast_if_small(cut_lineage(others.select("_row").distinct())), "_row", "left_anti")
    repeated = broadcast_if_small(members.groupBy("_row").count().where(F.col("count") > 1).select("_row"))
    once = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return kept.join(repeated, "_row", "left_anti").unionByName(once).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item.

    Documents are told apart by doc_id and text, as either may be shared or NULL.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = contained_items(keyed.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    leaks = cut_lineage(found.select(F.col("doc_id").alias("_row")).distinct())
    return keyed.join(broadcast_if_small(leaks), "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 2,048 tokens."""
    return pack_pieces(cut_into_pieces(docs, default_tokenizer_file(), 2048).drop("ids"), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
