"""Turns a table of documents into token ids for language-model training.

Each stage takes the documents that the one before kept and returns those that it
keeps; the last returns them with their token ids. ``run`` applies all stages and
saves the documents after each, so that a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.llm import byte_bpe, decontamination, language_id, line_dedup, shingle_join
from rowaudit.llm.storage import saved, unused

#: Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.4
#: Words of a shingle and least similarity in percent of near copies.
COPY_WORDS, COPY_PERCENT = 5, 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or without a clear language, and fills in missing languages."""
    model = language_id.fit(docs)
    name = unused("predicted", docs)
    predicted = docs.withColumn(name, language_id.language(spark, "text", model))
    language, score = F.col(f"{name}.lang_pred"), F.col(f"{name}.score")
    known = predicted.where((language != language_id.UNDETERMINED) & (score >= MIN_LANGUAGE_SCORE))
    return known.withColumn("lang", F.coalesce("lang", language)).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that stand in an earlier document, and drops documents that have no other lines."""
    emptied = unused("emptied", docs)
    cut = line_dedup.drop_repeated_lines(docs, dropped=unused("lines_dropped", docs), emptied=emptied).where(~F.col(emptied))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    groups = shingle_join.join_similar(docs, words=COPY_WORDS, percent=COPY_PERCENT)
    copies = saved(groups.where("component_id <> doc_id").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a question of the ``benchmark`` table."""
    found = decontamination.leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(saved(found.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``token_ids``, their number, and whether they decode to the very same text; replaces columns of these names."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = docs.drop("token_ids", "n_tokens", "exact")
    name = unused("coded", docs)
    coded = docs.withColumn(name, byte_bpe.round_trip(spark, "text", ranks))
    return coded.select(
        *docs.columns,
        F.col(f"{name}.ids").alias("token_ids"),
        (F.octet_length(f"{name}.ids") / 4).cast("long").alias("n_tokens"),
        (F.col(f"{name}.decoded") == F.encode("text", "UTF-8")).alias("exact"),
    )


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
