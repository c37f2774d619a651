"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a directory of tables as described
in ``corater.llm.corpus``, and processes the full output of the previous stage. All stages except
the last preserve the input columns. See each stage's underlying operator for how it handles null
and empty texts, null and duplicate ids, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from corater.llm.corpus import read_documents, read_table, resolve_tokenizer_path
from corater.llm.ngram_join import drop_near_duplicates
from corater.llm.packing import chunk_examples, pack
from corater.llm.quality import QualityModel
from corater.llm.queries import END_OF_DOCUMENT_ID, WORD_TOKENIZER_FILE
from corater.llm.suffix_dedup import remove_repeated_spans
from corater.llm.tokenizing import tokenize_documents
from corater.plans.scratch import materialize

# About fifty short words, which is longer than the boilerplate that good documents share.
PASSAGE_BYTES = 240


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier, using any labelled good as positive examples."""
    positive_labels_df = read_table(spark, sf_dir, "labels").filter("quality = 1")
    return QualityModel.fit(docs, positive_labels_df).accepted(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, drop documents left empty by this, and recompute ``n_chars``."""
    return remove_repeated_spans(docs, PASSAGE_BYTES).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ``ids`` and its position in a 4,096-token sequence."""
    examples_df = tokenize_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return pack(chunk_examples(examples_df))


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each in the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
