"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the session, the documents that its predecessor kept and the data folder. All but the last
return documents with the columns they got. ``run`` writes each stage's result and reads it again, so a lost
executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import line_field, near_duplicates, packing, repeated_passages, secrets
from meteoflow.session import checkpoint_dir
from meteoflow.sources.tables import read_table


def _counted(documents: DataFrame) -> DataFrame:
    """Bring ``n_chars`` back in line with the text, where there is such a column."""
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else documents


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the line classifier predicts to be bad."""
    verdict = line_field.classify(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(verdict.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document holds."""
    return _counted(repeated_passages.drop_repeated_passages(docs).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    verdict = near_duplicates.near_duplicates(docs)
    return docs.join(verdict.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in every text."""
    return _counted(secrets.redact(docs, secrets.learn(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    folder = posixpath.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
