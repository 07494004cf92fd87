"""The corpus operators applied to whole tables of a folder.

Each function takes a SparkSession and a folder that holds the tables as
Parquet (``documents``, ``pages``, ``embeddings``, ``benchmark``, ``labels``)
and returns one DataFrame. Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names, unless another is given.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowaudit.llm import (
    byte_bpe,
    byte_model,
    decontamination,
    language_id,
    line_dedup,
    merkle_manifest,
    page_text,
    personal_data,
    shingle_join,
    spelling_variants,
    text_quality,
    token_counts,
    vector_dedup,
)

#: Characters of a word that is looked up for spelling variants, at least.
MIN_WORD = 7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(file: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and word-piece tokens of every document, to size a training mix."""
    pieces = token_counts.read_pieces(_tokenizer("piece_bpe_32k.model", tokenizer_dir))
    documents = _table(spark, folder, "documents")
    return documents.select("doc_id", token_counts.token_count(spark, "text", pieces).alias("n")).select("doc_id", "n.*")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: a count for each base kind, a digest of their spans, and all spans."""
    found = _table(spark, folder, "documents").select("doc_id", personal_data.personal_data("text").alias("found"))

    def of(kind: str):
        return F.filter("found", lambda span: span["kind"] == kind)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda span: span["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    coded = _table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip(spark, "text", ranks).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    The rest, marked ``held_out``, measures the accuracy.
    """
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(documents.where(~held_out))
    predicted = documents.select("doc_id", held_out.alias("held_out"), language_id.language(spark, "text", model).alias("p"))
    return predicted.select("doc_id", "held_out", "p.*")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    extracted = page_text.main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return extracted.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that point the same way, and the one of each group to keep."""
    return vector_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers and names."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and whether to keep it."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return text_quality.judge(_table(spark, folder, "documents"), trusted)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return shingle_join.join_similar(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand in an earlier one already."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash-tree proof of every document, and whether it still verifies.

    As a trial of the proofs, one document in five is checked as if its text had been lower-cased.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    documents = _table(spark, folder, "documents").select(columns)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = documents.select(
        F.col("source").alias("tree"),
        F.col("doc_id").alias("id"),
        merkle_manifest.row_hash(columns).alias("hash"),
        F.when(tampered, merkle_manifest.row_hash(columns, {"text": lowered})).alias("found"),
    )
    manifest = merkle_manifest.build(leaves)
    if manifest is None:
        return spark.createDataFrame([], merkle_manifest.PROOFS).withColumnRenamed("id", "doc_id")
    return merkle_manifest.prove(manifest).withColumnRenamed("id", "doc_id")


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with their usual spelling.

    As a trial, a known share of the occurrences (by the hash of document and word) loses one character first.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{MIN_WORD},}})")))
    words = _table(spark, folder, "documents").select("doc_id", run.alias("run"))
    lowered = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    words = words.select(lowered.alias("run"), F.crc32(F.concat_ws(":", "doc_id", lowered)).alias("hash"))
    at = (F.col("hash") % F.char_length("run")).cast("int")
    shortened = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
    spelled = words.select(F.when(F.col("hash") % 31 == 0, shortened).otherwise(F.col("run")).alias("word"))
    counted = spelled.groupBy("word").agg(F.count("*").alias("n")).where((F.char_length("word") >= MIN_WORD) & (F.col("n") >= 2))
    return spelling_variants.group_variants(counted).select("word", "form", "root", "n", "n_near", "form_n")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a byte model learned from six sevenths of them.

    The rest, marked ``held_out``, shows how well the model predicts new text.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    documents = _table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text", (~held_out).alias("learn"))
    scored = byte_model.score_texts(documents)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), *columns)
