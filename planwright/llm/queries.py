"""The corpus jobs: each applies one operator to a whole table and returns its result row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.llm.byte_pair_encoding import decode_column, encode_column, load_model
from planwright.llm.decontamination import find_benchmark_passages
from planwright.llm.html_extraction import main_text_column
from planwright.llm.language_id import fit_language_model, language_column
from planwright.llm.lexical_search import rank_documents
from planwright.llm.license_scan import NOTICES, PHRASES, find_notices, words_column
from planwright.llm.simhash_dedup import simhash_components
from planwright.llm.toxicity import fit_toxicity, toxicity_column
from planwright.llm.virtual_slots import edit_map, place_records, slot_shares, store_map, with_slots
from planwright.session import run_dir
from planwright.sources import read_table

TEST_FOLDS = 5  # one document in so many is held out of language training
TOXICITY_FOLDS, HELD_OUT_FOLD = 4, 2  # one document in four is held out of the toxicity examples
TOXIC_FROM = 0.3
SHARDS = 24


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices per document: how many phrases, where, and which licences."""
    documents = read_table(spark, source_dir, "documents")
    phrase = F.when(F.col("notice") < len(PHRASES), F.struct("start_word", "label"))
    found = (
        find_notices(documents, PHRASES + NOTICES)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.count(phrase).alias("n_base"),
            F.min(phrase["start_word"]).alias("first_word"),
            F.max(phrase["start_word"]).alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(phrase["label"])), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
            F.max("coverage").alias("score"),
        )
    )
    words = documents.select("doc_id", F.size(words_column(F.col("text"))).cast("bigint").alias("n_words"))
    return words.join(found, F.col("doc_id") == F.col("found_id"), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0).cast("bigint")).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard of 24 and its place there, balanced by bytes."""
    documents = read_table(spark, source_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = documents.select("doc_id", F.crc32(text).alias("text_crc32"), text.alias("text"))
    size = (F.octet_length("text") + 8).cast("bigint")
    slotted = with_slots(sized, "doc_id", F.col("text"), size, SHARDS, keep=("text_crc32",))
    slot_map = store_map(spark, edit_map(slot_shares(slotted), SHARDS), run_dir(spark, "slot-map"), version=1)
    return place_records(slotted, slot_map, ["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash_components(read_table(spark, source_dir, "documents"), shingle_words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item or a near copy of one, with the item and the place."""
    return find_benchmark_passages(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), threshold=0.8
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learnt without the held-out fold."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % TEST_FOLDS == 0
    model = fit_language_model(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_column(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    model = load_model()
    documents = read_table(spark, source_dir, "documents")
    encoded = documents.select("doc_id", encode_column(F.col("text"), model).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode_column(F.col("ids"), model).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How toxic every document is, judged by labelled examples outside the held-out fold."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % TOXICITY_FOLDS == HELD_OUT_FOLD
    index = fit_toxicity(documents, read_table(spark, source_dir, "labels").where(~held_out))
    judged = documents.select("doc_id", held_out.alias("held_out"), toxicity_column(F.col("text"), index).alias("found"))
    score = F.col("found.score")
    return judged.select(
        "doc_id", "held_out", score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"), "found.evidence"
    )


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return rank_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), top=50)
