"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder of the tables) and works on all that
the stage before it kept.  All but the last return the columns of ``documents``.
A stage hands an operator the columns it reads and all others as one, so columns
of any name pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.llm import decontamination, language_id, packing, secrets, simhash
from clusterlens.llm.components import stored
from clusterlens.llm.tokens import tokenizer_file
from clusterlens.session import read_table

#: Pooled probability below which a text counts as no language at all.
LEAST_SCORE = 0.35
#: Words whose ids a worker remembers while packing; few, since workers still hold memory of earlier stages.
KNOWN_WORDS = 200_000


#: Columns of documents that operators read.
READ = ("doc_id", "text", "lang")


def bundled(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and all others in the column ``others``."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in READ]
    return docs.select(*[c for c in READ if c in docs.columns], F.struct(F.lit(0).alias("none"), *others).alias("others"))


def unbundled(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of documents from rows made by :func:`bundled`."""
    return rows.select(*[F.col(c) if c in READ else F.col("others")[f"c{i}"].alias(c) for i, c in enumerate(columns)])


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the corpus's languages."""
    scored = language_id.with_language(bundled(docs), language_id.train(docs))
    return unbundled(scored.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE)), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, or any if none has an id.

    Ids can be null or repeated, so rows are told apart by a key of their own.
    It is stored, since a row read again could get another one.
    """
    rows = stored(bundled(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash.near_duplicates(rows.select("row_key", "text"), "row_key").join(rows.select("row_key", "doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = groups.groupBy("component_id").agg(first.alias("row_key")).select("row_key")
    return unbundled(rows.join(kept, "row_key", "left_semi"), docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    hits = decontamination.benchmark_hits(bundled(docs), read_table(spark, sf_dir, "benchmark"))
    return unbundled(hits.where(~decontamination.is_contaminated()), docs.columns)


def secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars``, if there, counted anew."""
    masked = unbundled(secrets.without_secrets(bundled(docs)), docs.columns)
    return masked.withColumns({c: F.length("text").cast("long") for c in docs.columns if c == "n_chars"})


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their place in sequences of 4096 tokens."""
    source = docs.select("doc_id", "text")
    return packing.pack(source, tokenizer_file("word_bpe_49k.json"), ids=True, known_words=KNOWN_WORDS)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("secrets", secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
