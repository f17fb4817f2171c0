"""Corpus jobs over the tables ``documents``, ``benchmark``, ``embeddings`` and ``pages``.

Each function takes a session and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.llm import (
    decontamination,
    language_id,
    lexical_search,
    nearest_vectors,
    packing,
    pages,
    personal_data,
    repeats,
    resampling,
    secrets,
    sharding,
    simhash,
    token_files,
)
from clusterlens.llm.tokens import tokenizer_file
from clusterlens.session import fresh_work_path, read_table


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and texts of all documents."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in passages of 13 words from the benchmark."""
    hits = decontamination.benchmark_hits(texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of each document: fingerprints at most 4 bits apart, linked on."""
    found = simhash.near_duplicates(texts(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    return packing.pack(texts(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    folder = fresh_work_path(spark, "tokens")
    files = token_files.write_token_files(texts(spark, data_dir), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_documents(spark, files)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth embedding with all others."""
    return nearest_vectors.top_products(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 256 training shards, and list where each one lies."""
    folder, names = fresh_work_path(spark, "shards"), [f"shard-{i:03d}" for i in range(256)]
    sharding.write_shards(sharding.with_shard(read_table(spark, data_dir, "documents"), names), folder)
    return spark.read.parquet(folder).select("doc_id", "slot", "shard")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens, keys and other random strings in each document."""
    return secrets.spans_and_digest(texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that never saw the held-out third."""
    documents = read_table(spark, data_dir, "documents")
    apart = language_id.held_out(F.col("doc_id"))
    model = language_id.train(documents.where(~apart))
    source = documents.select("doc_id", apart.alias("held_out"), "text")
    return language_id.with_language(source, model).drop("text")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers and looser personal data in each document."""
    return personal_data.spans_and_digest(texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses when passages of 50 words stay only where they come first."""
    kept = repeats.without_repeats(texts(spark, data_dir))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page, without menus, adverts and other parts of the site."""
    found = pages.with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document resembles the benchmark, and the twentieth that is drawn by it."""
    return resampling.resampled(texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by its words."""
    return lexical_search.best_documents(texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))
