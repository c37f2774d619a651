"""Predefined queries, each applying one operator to a full table in a ``corpus`` directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from corater.llm.arrays import ID_TYPE
from corater.llm.bpe import BytePairCodec
from corater.llm.corpus import read_documents, read_table, resolve_tokenizer_path
from corater.llm.documents import text_or_empty
from corater.llm.licenses import build_license_report
from corater.llm.ngram_join import find_similarity_components
from corater.llm.packing import chunk_examples, pack
from corater.llm.quality import QUALITY_THRESHOLD, QualityModel
from corater.llm.sharding import assign_shards
from corater.llm.suffix_dedup import with_repeated_spans
from corater.llm.tokenizing import tokenize_documents
from corater.llm.vector_search import find_nearest_vectors

QUANTISATION_STEPS = 64
QUERY_STRIDE = 20
N_NEIGHBOURS = 20
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
N_FOLDS = 5
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's repeated spans of 400+ bytes and hash the remaining bytes."""
    docs_with_spans = with_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return docs_with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding, ranked by quantised inner product."""
    quantised = transform(
        "embedding",
        lambda x: when(
            F.abs(x) < float("inf"), floor(QUANTISATION_STEPS * x.cast("double"))
        ),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("embedding")
    )
    return find_nearest_vectors(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return their positions and checksums."""
    docs = read_documents(spark, data_dir)
    chunks = chunk_examples(
        tokenize_documents(
            docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID
        )
    )
    chunks_with_checksums = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack(chunks_with_checksums).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document."""
    return build_license_report(read_documents(spark, data_dir))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping duplicate texts adjacent."""
    text_bytes = text_or_empty().cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    sharded = assign_shards(
        records, N_SHARDS, col("text_hash"), col("size"), col("doc_id")
    )
    return sharded.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    codec = BytePairCodec.from_file(spark, resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))
    round_trip = codec.round_trip(text_or_empty()).alias("both")
    tokenized = read_documents(spark, data_dir).select("doc_id", round_trip)
    return tokenized.select(
        "doc_id",
        floor(length("both.ids") / ID_TYPE.itemsize).alias("n_tokens"),
        sha2("both.ids", 256).alias("ids_sha256"),
        sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on positive labels outside a 20% holdout of ids."""
    is_held_out = crc32(col("doc_id").cast("string")) % N_FOLDS == 0
    docs = read_documents(spark, data_dir)
    trusted = read_table(spark, data_dir, "labels").filter(
        ~is_held_out & (col("quality") == 1)
    )
    score = QualityModel.fit(docs, trusted).score(text_or_empty())
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_similarity_components(docs, n_words=4, threshold=0.85)
