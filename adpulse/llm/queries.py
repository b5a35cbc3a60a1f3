"""Jobs over the tables of one data folder, each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import decontamination, language, near_duplicates, packing, phrases, ppm, sharding, token_files, toxicity
from adpulse.llm.near_copies import near_copies
from adpulse.llm.neighbours import nearest_neighbours
from adpulse.llm.periodic_runs import periodic_runs
from adpulse.llm.tokens import default_tokenizer_file
from adpulse.session import new_work_dir
from adpulse.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place and checksum."""
    folder = new_work_dir(spark, "token_files")
    token_files.write_token_files(documents(spark, data_dir), folder, default_tokenizer_file())
    found = token_files.read_token_files(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide all documents among 40 shards of near equal bytes."""
    placed = sharding.shard_documents(documents(spark, data_dir), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 2,048 tokens as possible."""
    pieces = packing.cut_into_pieces(documents(spark, data_dir), default_tokenizer_file(), 2048)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(pieces, 2048)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def learned_fold(modulus: int, held_out: int = 0) -> Column:
    """True for documents that models may learn from, and false for those held out."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(modulus)) != held_out


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates and the number of links of every document."""
    return near_duplicates.similar_documents(documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = documents(spark, data_dir)
    weights = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels"), learned_fold(5))
    return toxicity.score_toxicity(docs, weights).select(
        "doc_id", (~learned_fold(5)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = documents(spark, data_dir)
    found = language.identify_languages(docs.select("doc_id", "text"), language.learn_languages(docs, learned_fold(5)))
    return found.select("doc_id", (~learned_fold(5)).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.contained_items(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    scored = ppm.score_texts(documents(spark, data_dir), learned_fold(7, held_out=2))
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most for how often they occur."""
    found = phrases.collocations(phrases.frequent_runs(documents(spark, data_dir)))
    return found.withColumn("rank", F.col("rank").cast("long"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies of every document, and which document of each stays."""
    return near_copies(documents(spark, data_dir))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of its periodic runs, the longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest
    period. exponent_milli is its length in thousandths of a period.
    """
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
