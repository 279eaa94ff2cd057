"""Queries that run each operator on a full input table with production settings and return a verifiable report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, crc32, length, lit, octet_length, sha2

from tickloom.llm.jaccard import components_with_degrees
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.line_dedup import dedup_lines
from tickloom.llm.main_text import extract_main_text
from tickloom.llm.mixing import Mixture, mix_sources
from tickloom.llm.packing import pack_documents
from tickloom.llm.repetition import measure_repetition
from tickloom.llm.sharding import write_shards
from tickloom.llm.texts import text_or_empty
from tickloom.llm.token_store import TokenStore
from tickloom.llm.tokenizing import checksums, vocabulary_file
from tickloom.session import new_scratch_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

# Training mixture: weight crawl data at 25% and upsample lower-resource languages.
_SOURCE_NUMBERS = {
    "crawl": [0],
    "news": range(1, 8),
    "forums": range(8, 15),
    "books": range(15, 20),
}
TRAINING_MIXTURE = Mixture(
    domains={
        f"src{number}": domain
        for domain, numbers in _SOURCE_NUMBERS.items()
        for number in numbers
    },
    domain_weights={"crawl": 5, "news": 5, "forums": 4, "books": 6},
    lang_weights={"en": 8, "de": 4, "fr": 4, "es": 4},
    source_weights={"src1": 3, "src15": 3},
    corpus_share=1.0,
    max_epochs=3,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and degree (5-word shingles, Jaccard similarity >= 0.8)."""
    return components_with_degrees(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    deduped = dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch in the training mixture."""
    mixed = mix_sources(read_documents(spark, data_dir), TRAINING_MIXTURE)
    return mixed.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token ids, then read it back and report each document's location and checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    vocabulary_path = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    store = TokenStore.write(
        read_documents(spark, data_dir), path, vocabulary_path, end_id=1
    )
    return (
        store.documents()
        .withColumn("ids_crc32", arrow_udf(checksums, "long")("ids"))
        .drop("ids")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return measure_repetition(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text", "repeat_spans")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return pack_for_training(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into sequences of up to 1,024 byte-level tokens, returning pieces with their ids and checksums."""
    return pack_documents(
        docs, vocabulary_file("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes."""
    return scan_licenses(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text", "license_spans"
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Write the corpus as shuffled shards with equal row counts, then read it back and report each document.

    `grown_shard` is always null because adding a shard moves the shard boundaries.
    """
    sharded_docs = write_shards(
        read_documents(spark, data_dir),
        output_dir or new_scratch_path(spark, "shards"),
        shards,
        seed,
    )
    return sharded_docs.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = extract_main_text(
        spark.read.schema(PAGES_SCHEMA).parquet(f"{data_dir}/pages.parquet")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
