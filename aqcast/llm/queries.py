"""Queries that run each corpus operator on a full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from aqcast.llm.byte_bpe import read_ranks, round_trip
from aqcast.llm.importance import score_importance
from aqcast.llm.inputs import read_table, resolve_tokenizer_path
from aqcast.llm.jaccard import find_near_duplicate_groups
from aqcast.llm.language import fit_language_model, identify_languages
from aqcast.llm.main_text import extract_main_text
from aqcast.llm.neighbours import find_nearest_neighbours
from aqcast.llm.packing import pack_pieces, tokenise_into_pieces
from aqcast.llm.search import build_index, search
from aqcast.llm.token_counts import compile_tokenizer, count_tokens
from aqcast.llm.url_filter import ALLOW, BLOCK, filter_urls

# Hand-written rules used to train the URL filter.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def _is_query(id_column: str) -> Column:
    return col(id_column) % 100 == 0


def bm25_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k BM25 matches for every hundredth document, including self-matches."""
    documents = read_table(spark, data_dir, "documents")
    return search(build_index(documents), documents.where(_is_query("doc_id")), k)


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled good and flag whether it is sampled."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_importance(documents, labels)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping menus, adverts and comments."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed sequences and a checksum of its token ids."""
    pieces = tokenise_into_pieces(
        documents, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return one row per piece."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the k nearest neighbours of every hundredth embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where(_is_query("vec_id")), k)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(documents.where(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule, if any."""
    pages = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return pages.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context limit."""
    transducer = compile_tokenizer(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), transducer).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    ranks = read_ranks(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return round_trip(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
