"""Readers for the corpus directory, which stores each table as ``<name>.parquet``.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has
``doc_id`` and a ``quality`` of 0 or 1; ``embeddings`` has ``vec_id`` and ``embedding``; and
``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from corater.session import apply_defaults
from corater.sources import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Documents are long, so limit Arrow batches by byte size as well as row count.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Spark's minimum input split size.
MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    apply_defaults(spark, ARROW_BATCH_CONF)
    return spark.read.parquet(_path(corpus_dir, name))


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if the files are too small to use all cores."""
    docs = read_table(spark, corpus_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        files.size(spark, _path(corpus_dir, "documents"))
        < parallelism * MIN_SPLIT_BYTES
    )
    return docs.repartition(parallelism) if is_small else docs


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def _path(corpus_dir: str, name: str) -> str:
    return f"{corpus_dir.rstrip('/')}/{name}.parquet"
