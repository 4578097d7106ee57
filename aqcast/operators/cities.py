"""Build the city lookup table and validate requests against it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, nullif, when

from aqcast.functions.numbers import parse_number
from aqcast.operators.keyed import join_by_city, keep_last
from aqcast.sources.schemas import REQUEST_KEY
from aqcast.sources.topics import EXPECTED_STATUS, INPUT

ACCEPTED = "accepted"
UNKNOWN_PROVINCE = "?"


def listed_cities(lines: DataFrame) -> DataFrame:
    """Deduplicate by city id, keeping the last line's raw strings and adding an ``n_lines`` count."""
    renamed = lines.where(col("id_localita").isNotNull()).select(
        col("id_localita").alias("id_location"),
        col("localita").alias("city_name"),
        col("prov").alias("province"),
        "lat",
        "lon",
        "line_no",
    )
    return keep_last(renamed, ["id_location"], ["line_no"], n_lines=count("*")).drop(
        "line_no"
    )


def city_catalog(lines: DataFrame) -> DataFrame:
    """Return ``listed_cities`` with numeric coordinates and a ``coords_ok`` range check."""
    lat = parse_number(col("lat"))
    lon = parse_number(col("lon"))
    return listed_cities(lines).select(
        "id_location",
        *[nullif(name, lit("")).alias(name) for name in ("city_name", "province")],
        lat.alias("lat"),
        lon.alias("lon"),
        (lat.between(-90, 90) & lon.between(-180, 180))
        .eqNullSafe(True)
        .alias("coords_ok"),
        "n_lines",
    )


def with_province(rows: DataFrame, lines: DataFrame, salt_column: str) -> DataFrame:
    """Add the city's ``province``, or ``?`` if unknown. See ``join_by_city`` for ``salt_column``."""
    provinces = listed_cities(lines).select("id_location", "province")
    return join_by_city(rows, provinces, salt_column).fillna(
        {"province": UNKNOWN_PROVINCE}
    )


def has_start_status() -> Column:
    """Return whether a user request's status exactly matches the one that starts a forecast."""
    return col("status").eqNullSafe(EXPECTED_STATUS[INPUT])


def is_well_formed() -> Column:
    """Return whether a user request has the start status and a non-null city id, known or not."""
    return has_start_status() & col("id_location").isNotNull()


def gate_requests(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate requests, returning each ``request_id``'s ``verdict`` and, if accepted, city details."""
    validation_status = (
        when(~has_start_status(), "bad_status")
        .when(col("n_lines").isNull(), "unknown_location")
        .otherwise(ACCEPTED)
    )
    city_columns = [
        when(validation_status == ACCEPTED, col(name)).alias(name)
        for name in ("city_name", "lat", "lon")
    ]
    return join_by_city(requests.distinct(), listed_cities(lines), "request_id").select(
        "request_id",
        "id_location",
        "request_time",
        validation_status.alias("verdict"),
        *city_columns,
    )


def select_accepted_requests(
    validated_requests: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the distinct request keys, plus ``extra_columns``, of the accepted requests."""
    return (
        validated_requests.where(col("verdict") == ACCEPTED)
        .select(*REQUEST_KEY, *extra_columns)
        .distinct()
    )
