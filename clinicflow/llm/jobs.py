"""Corpus jobs over whole stored tables: one function per job, (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import (fingerprints, language, near_copies, nearest, packing, pieces, ranking,
                            repeats, secrets, surrogates, token_files, url_filter, vector_codes)
from clinicflow.llm.scratch import Scratch
from clinicflow.llm.tokens import read_tokenizer
from clinicflow.llm.url_filter import Rule
from clinicflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's place and checksum."""
    path = Scratch(spark, "corpus-tokens").path("files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path,
                                  read_tokenizer(tokenizer_file("byte_bpe_50k.json")))
    docs = token_files.read_token_files(spark, path)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the corpus into training sequences of 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"),
                                    read_tokenizer(tokenizer_file("word_bpe_49k.json")))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the corpus into near copies and mark the document that stands for each group."""
    return near_copies.near_copies(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint the corpus and measure how far fingerprints follow a partial edit."""
    return fingerprints.fingerprint_with_neighbours(read_table(spark, tables_dir, "documents"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in the corpus and tell those in use from copied examples."""
    return secrets.span_report(secrets.find_secrets(read_table(spark, tables_dir, "documents")))


#: Rules of the crawl's URL policy.
URL_RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"),
             Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"),
             Rule("block", "net", "/fr/")]
#: Words in a host's name that put its pages on the list of blocked addresses.
SPAM_HOST_WORDS = ("spam", "pills", "casino", "porn", "viagra", "betting", "payday")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by the URL policy and the list of spam addresses."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    host, path = url_filter.host_and_path()
    listed = pages.where(host.rlike("|".join(SPAM_HOST_WORDS))).select(
        url_filter.canonical(host, path).alias("key"))
    return url_filter.judge_urls(pages, URL_RULES, listed).drop("url")


def held_out() -> Column:
    """The quarter of documents from which nothing is learned, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from samples of the documents not held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify_languages(docs, docs.where(~held_out()).select("text", "lang"),
                                        ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score",
                        "phrase_length")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_by_inner_product(vectors, F.col("vec_id") % 50 == 0, k=5)


def corpus_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with personal data replaced by surrogates.

    ``clinicflow.surrogate.key`` holds the secret key.  Without it, a run draws a key of its own.
    """
    key = spark.conf.get("clinicflow.surrogate.key", None) or uuid.uuid4().hex
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the corpus with a SentencePiece model, decode it, and compare with the texts."""
    docs = read_table(spark, tables_dir, "documents")
    coded = pieces.encode_and_decode(
        docs, pieces.read_pieces(tokenizer_file("piece_bpe_32k.model")), ["doc_id", "text"])
    return coded.select("doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"),
                        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents of the corpus that answer each benchmark item best."""
    path = Scratch(spark, "ranked-documents").path("index")
    ranking.write_index(read_table(spark, tables_dir, "documents"), path)
    index = spark.read.schema(ranking.INDEX_SCHEMA).parquet(path)
    return ranking.search(index, read_table(spark, tables_dir, "benchmark"), k=50)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as eight one-byte codes, with a checksum of the codebooks they refer to."""
    codes, books = vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"))
    listed = ",".join(map(str, books.ravel().tolist()))
    return codes.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(
        hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus without passages that earlier documents hold, as word counts and checksums."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
