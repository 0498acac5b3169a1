"""From raw documents to token ids, in five stages.

Each stage takes what the one before kept. All but the last return documents
with the columns they came with; the source mix adds ``copy_number``, the number
of each copy, in place of a column of that name. Null text counts as empty, equal
rows are copies like any others, texts of any length are treated as a whole, and
an empty table goes through every stage as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.exact_dedup import exact_duplicates
from tallyflow.llm.jobs import PIECE_VOCABULARY, tokenizer_file
from tallyflow.llm.mixing import mix_sources
from tallyflow.llm.piece_codec import encode_pieces
from tallyflow.llm.quality_model import score_column, statistics_column, train_quality
from tallyflow.llm.simhash import near_duplicates
from tallyflow.llm.text import stored
from tallyflow.sources.tables import read_table

#: Tells the copies apart that the source mix makes of a document, from 0.
COPY = "copy_number"


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored with a number for each row, which tells repeated rows apart."""
    name = "row_number"
    while name in {column.lower() for column in docs.columns}:
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def _by_age(row: str) -> Column:
    """A key under which the smallest doc_id comes first, null ids last."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("doc_id"), F.col(row).alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null text counts as empty."""
    statistics = docs.select("doc_id", statistics_column(F.col("text")).alias("statistics"))
    model = train_quality(statistics.withColumnRenamed("doc_id", "id"), read_table(spark, sf_dir, "labels"))
    return docs.where(score_column(statistics_column(F.col("text")), model) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal text, keep the one with the smallest doc_id."""
    rows, row = _numbered(docs)
    found = exact_duplicates(rows.select(_by_age(row).alias("key"), "text"), "key")
    dropped = found.where(~F.col("kept")).select(F.col("key.row").alias(row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest doc_id."""
    rows, row = _numbered(docs)
    found = near_duplicates(rows.select(_by_age(row).alias("key"), "text"), "key")
    dropped = found.where(F.col("key") != F.col("component_id")).select(F.col("key.row").alias(row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words."""
    rows, row = _numbered(docs)
    copies = mix_sources(rows, row).where("copies > 0").select(row, F.array_repeat(F.lit(1), F.col("copies")).alias("copies"))
    numbered = copies.select(row, F.posexplode("copies").alias(COPY, "one"))
    columns = [column for column in docs.columns if column.lower() != COPY]
    return rows.select(row, *columns).join(numbered, row).select(*columns, COPY)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as SentencePiece ids, other ones for each copy of a document."""
    return encode_pieces(docs, tokenizer_file(PIECE_VOCABULARY), copy_column=COPY if COPY in docs.columns else None)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; what each returns
    is written to the shared folder and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
