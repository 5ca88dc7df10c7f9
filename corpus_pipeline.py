"""From raw documents to packed training sequences, in stages over the whole corpus.

Each stage takes the documents that the stage before it kept and its result is written before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import language, near_copies, packing, secrets
from clinicflow.llm.jobs import tokenizer_file
from clinicflow.llm.scratch import Scratch
from clinicflow.llm.tokens import read_tokenizer
from clinicflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the corpus labels.

    A missing ``lang`` is filled with the language found.
    """
    found = language.identify_languages(docs, docs.select("text", "lang"), docs.columns)
    known = found.where("lang_known")
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat an id are one document and stay or go together.
    """
    copies = near_copies.near_copies(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets that look in use; documents and copied examples stay."""
    return secrets.mask_live_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packing.pack_documents(docs, read_tokenizer(tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
