"""From raw documents to token ids: language, near copies, benchmark passages, encoding.

`run(spark, source_dir)` applies the stages in order. Each stage reads what the one before
it stored, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.llm.byte_pair_encoding import encode_column, load_model
from planwright.llm.decontamination import drop_contaminated
from planwright.llm.language_id import fit_language_model, language_column
from planwright.llm.simhash_dedup import keep_one_per_component
from planwright.session import run_dir
from planwright.sources import read_table


def identify_language(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose text is null or has no letter, and write the predicted language into `lang` of the others.

    When too few documents are labelled to learn any language, `lang` is null.
    """
    model = fit_language_model(documents)
    language = language_column(F.col("text"), model)["lang"] if model.languages else F.lit(None).cast("string")
    return documents.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", language)


def drop_near_copies(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_component(documents, shingle_words=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(documents, read_table(spark, source_dir, "benchmark"), threshold=0.8)


def encode_documents(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every remaining document, in place of its text."""
    ids = encode_column(F.col("text"), load_model())
    return documents.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("encode_documents", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored under the shared folder."""
    folder = run_dir(spark, "corpus")
    documents = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, documents, source_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
