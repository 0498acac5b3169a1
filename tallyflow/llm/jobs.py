"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.alignment import align_tokenizers
from tallyflow.llm.exact_dedup import exact_duplicates
from tallyflow.llm.html_text import extract_pages
from tallyflow.llm.merge_codec import decode_merges, encode_merges
from tallyflow.llm.mixing import mix_sources
from tallyflow.llm.piece_codec import encode_pieces
from tallyflow.llm.piece_counts import count_pieces
from tallyflow.llm.quality_model import quality_scores
from tallyflow.llm.quality_rules import quality_rules
from tallyflow.llm.repeats import repeated_passages
from tallyflow.llm.simhash import near_duplicates
from tallyflow.llm.token_records import token_record_digests
from tallyflow.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of every document, and whether its mix of characters
    and common words is that of its language."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, a tenth of the merges dropped."""
    return encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_VOCABULARY))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, data_dir, "pages"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without its repeated passages of 400 bytes or more."""
    found = repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256",
                        (F.col("n_removed") > 0).alias("has_repeats"))


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return count_pieces(read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_VOCABULARY))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learnt quality of every document."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into the weighted mix of sources."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, written to record files and read back."""
    return token_record_digests(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_VOCABULARY))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def document_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-pair ids and the text decoded from them, as digests."""
    path = tokenizer_file(WORD_VOCABULARY)
    coded = decode_merges(encode_merges(read_table(spark, data_dir, "documents"), path), path)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_VOCABULARY))
