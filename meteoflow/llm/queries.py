"""The jobs of this package over a data folder: each reads whole tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import (line_field, near_duplicates, ngram_quality, packing, piece_paths, repeated_passages,
                           secrets, vector_codes, warc)
from meteoflow.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the keep decision of every document."""
    return ngram_quality.filter_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every document, learnt from the labels that are not held out."""
    return line_field.classify(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return repeated_passages.drop_repeated_passages(read_table(spark, folder, "documents"))


def token_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.cut(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    packed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    documents = read_table(spark, folder, "documents")
    encoded = piece_paths.encode_documents(documents, _tokenizer("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "round_trip")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back and describe each record."""
    pages = read_table(spark, folder, "pages")
    archives = warc.write_archives(pages, warc.archive_folder(pages))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the documents, with their place and probability."""
    documents = read_table(spark, folder, "documents")
    return secrets.scan(secrets.findings(documents), secrets.learn(documents))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of at least 0.98."""
    return vector_codes.near_duplicate_vectors(read_table(spark, folder, "embeddings"))
