"""Deduplicate and filter documents by request key."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from aqcast.functions.times import EPOCH
from aqcast.operators.keyed import keep_first_per_key, keep_last
from aqcast.sources.schemas import REQUEST_KEY


def select_document_ids(documents: DataFrame) -> DataFrame:
    """Select the request key and ``doc_id``, the only columns needed for deduplication."""
    return documents.select(*REQUEST_KEY, "doc_id")


def get_first_documents(documents: DataFrame) -> DataFrame:
    """Return the document with the lowest ``doc_id`` for each request."""
    return keep_first_per_key(documents, REQUEST_KEY, ["doc_id"])


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the document with the highest ``doc_id`` for each request."""
    return keep_last(documents, REQUEST_KEY, ["doc_id"])


def filter_unstored_documents(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the landed documents whose request has no stored document."""
    return landed.join(stored.select(*REQUEST_KEY).distinct(), REQUEST_KEY, "left_anti")


def union_stored_and_landed(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Union stored and landed documents, with a composite ``doc_id`` that sorts stored ones first."""

    def with_ranked_id(documents: DataFrame, rank: int) -> DataFrame:
        return documents.withColumn("doc_id", struct(lit(rank).alias("rank"), "doc_id"))

    return with_ranked_id(stored, 0).unionByName(with_ranked_id(landed, 1))


def filter_by_requests(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rows whose request key appears in ``requests``."""
    return rows.join(requests.select(*REQUEST_KEY), REQUEST_KEY, "left_semi")


def time_span(rows: DataFrame, time: str = "request_time") -> tuple[datetime, datetime]:
    """Return the min and max of the ``time`` column, or ``EPOCH`` for both if there are no rows."""
    min_time, max_time = rows.agg(F.min(time), F.max(time)).first()
    return min_time or EPOCH, max_time or EPOCH
