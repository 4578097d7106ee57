"""Four-stage pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the previous stage's output, and the input directory. The first
three filter rows and leave the columns unchanged. All stages return an empty result for empty
input, process long texts without truncation, and are unaffected by extra columns, whatever their
names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from aqcast.llm.familiarity import fit_familiarity_filter
from aqcast.llm.importance import resample
from aqcast.llm.inputs import read_table, resolve_tokenizer_path, limit_arrow_batch_size
from aqcast.llm.jaccard import drop_near_duplicates
from aqcast.llm.language import fit_language_model, identify_languages
from aqcast.llm.packing import pack_pieces, tokenise_into_pieces
from aqcast.llm.sharing import stored

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as a known language with a score of at least ``MIN_LANGUAGE_SCORE``.

    The model is trained on the rows with a ``lang``. Each row is classified by its text alone, so
    duplicate rows are kept or dropped together. Null texts and texts without a letter are dropped.
    If no row has a ``lang``, no model can be trained and all other rows are kept.

    A text in an unknown language can still score highly for a known one, so a text is also dropped
    if too few of its character n-grams were seen in training.
    """
    limit_arrow_batch_size(spark)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    has_known_ngrams = fit_familiarity_filter(docs)("text", "lang_pred")
    return predictions.where(
        (col("score") >= MIN_LANGUAGE_SCORE) & has_known_ngrams
    ).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents that resemble those labelled good, using importance resampling.

    The sample size is derived from the labels. Null and blank texts are dropped, and duplicate rows
    are kept or dropped together. If no document is labelled good, all other documents are kept.
    """
    return resample(docs, read_table(spark, sf_dir, "labels"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster, and deduplicate repeated rows.

    Texts without words and rows with a null id are not clustered, and are kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences, returning one row per piece.

    A null text is treated as empty. Each piece has its position, its token ``ids`` and their
    checksum; ``assemble_sequences`` concatenates the pieces.
    """
    limit_arrow_batch_size(spark)
    pieces = tokenise_into_pieces(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
