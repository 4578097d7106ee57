"""Builders for small test input tables. All cities, readings and messages are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aqcast.sources.schemas import INPUT_SCHEMAS

HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)
MONDAY = datetime(2024, 3, 25, 18, 5, 0, 1)

WORKING_LEVELS = {"07": 0.25, "08": 0.3, "18": 0.2, "19": 0.1}
REST_LEVELS = {"21": 0.05}


def make_traffic_profile() -> list[dict]:
    """Build a traffic profile with rush hours on working days and an evening peak on rest days."""
    zero_levels = {f"{hour:02d}": 0 for hour in range(24)}
    return [
        {
            "day_type": "feriale",
            "hourly_levels": json.dumps(zero_levels | WORKING_LEVELS),
        },
        {"day_type": "festivo", "hourly_levels": json.dumps(zero_levels | REST_LEVELS)},
    ]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table, and create any other missing input tables.

    Those are created empty, except for ``traffic_profile``, which gets the default profile.
    """
    for name, ddl in INPUT_SCHEMAS.items():
        path = Path(data_dir, f"{name}.parquet")
        if name in tables or not path.exists():
            rows = tables.get(
                name, make_traffic_profile() if name == "traffic_profile" else []
            )
            path.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))
            file_name = f"part-{len(list(path.iterdir()))}.parquet"
            # Write to a hidden file and rename it, so a running stream never reads a partial file.
            pq.write_table(table, path / f"_{file_name}")
            (path / f"_{file_name}").rename(path / file_name)
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Sort by all columns and collect the given ones as tuples, or as scalars if there is one."""
    rows = df.orderBy(*df.columns).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def city(
    line_no: int, id_location: int | None, name: str | None = "Valdoria", **overrides
) -> dict:
    """Build a row of the city list."""
    row = {
        "line_no": line_no,
        "localita": name,
        "prov": "VD",
        "id_localita": id_location,
    }
    return row | {"lat": "45.1", "lon": "9.2"} | overrides


def make_request(
    request_id: int, time: datetime, id_location: int | None = 1, status="START"
) -> dict:
    """Build a user request row."""
    row = {"request_id": request_id, "request_time": time}
    return row | {"id_location": id_location, "status": status}


def speeds(current: float | None = 40.0, free_flow: float | None = 50.0) -> dict:
    """Build a traffic payload."""
    return {"current_speed": current, "free_flow_speed": free_flow}


def sample(
    sample_id: int, time: datetime, current: float = 40.0, id_location: int = 1
) -> dict:
    """Build a traffic sample row with a free-flow speed of 50."""
    row = {"sample_id": sample_id, "id_location": id_location, "request_time": time}
    return row | {"request_data": speeds(current)}


def air(time: datetime, aqi_values: list) -> list[dict]:
    """Build an air payload with one reading per hour, going backwards from ``time``."""
    return [
        {"aqi": aqi, "datetime": f"{time - hours_ago * HOUR:%Y-%m-%d:%H}"}
        for hours_ago, aqi in enumerate(aqi_values)
    ]


def weather(time: datetime, by_lead: dict | None = None, n_days: int = 5) -> dict:
    """Build a weather payload that defaults to no rain or wind.

    ``by_lead`` maps lead times in hours to ``(rain, probability, wind)`` overrides.
    """
    midnight = datetime.combine(time, datetime.min.time())

    def make_hourly_entry(hour_offset: int) -> dict:
        rain, probability, wind = (by_lead or {}).get(
            hour_offset - time.hour, (0, 0, 0)
        )
        str_values = [
            None if value is None else str(value) for value in (rain, probability, wind)
        ]
        return {
            "ora": str(hour_offset % 24),
            "precipitazioni": str_values[0],
            "probabilita_prec": str_values[1],
            "vento": {"intensita": str_values[2]},
        }

    days = [
        {
            "data": f"{midnight + day * 24 * HOUR:%Y-%m-%d}",
            "previsione_oraria": [
                make_hourly_entry(day * 24 + hour) for hour in range(24)
            ],
        }
        for day in range(n_days)
    ]
    return {"localita": {"previsione_giorno": days}}


def document(
    doc_id: int, time: datetime, payload: object, id_location: int = 1
) -> dict:
    """Build a row of a raw table."""
    row = {"doc_id": doc_id, "id_location": id_location, "request_time": time}
    return row | {"stored_at": time + 5 * SECOND, "request_data": payload}


def make_ready_feeds(
    *times: datetime, seed: int = 59, by_lead: dict | None = None
) -> dict:
    """Build the three raw tables so that city 1's requests at ``times`` are ready to forecast."""
    payload_builders = {
        "raw_traffic": lambda time: speeds(),
        "raw_air": lambda time: air(time, [seed]),
        "raw_weather": lambda time: weather(time, by_lead),
    }
    return {
        table: [document(i, time, build_payload(time)) for i, time in enumerate(times)]
        for table, build_payload in payload_builders.items()
    }


def forecast(
    doc_id: int, time: datetime, predictions: list | None, id_location: int = 1
) -> dict:
    """Build a row of the forecast store."""
    arrays = {"predictions": predictions, "exp_traffic": [0.1] * len(predictions or [])}
    return document(doc_id, time, None, id_location) | arrays


def make_response(
    response_id: int, time: datetime, feed: str, body: str | None, **overrides
) -> dict:
    """Build a landed provider response for city 1."""
    row = {
        "response_id": response_id,
        "id_location": 1,
        "request_time": time,
        "feed": feed,
    }
    return (
        row
        | {"landed_at": time + 2 * SECOND, "http_status": 200, "body": body}
        | overrides
    )


def make_message(
    message_id: int, topic: str, payload: bytes | dict | None, **overrides
) -> dict:
    """Build a row of the broker log, keyed by city 1."""
    if isinstance(payload, dict):
        payload = json.dumps(payload).encode()
    row = {
        "message_id": message_id,
        "topic": topic,
        "partition_no": 0,
        "offset_no": message_id,
    }
    return row | {"sent_at": MONDAY, "id_location": 1, "payload": payload} | overrides


def make_valid_message(
    message_id: int, topic: str, time: datetime, id_location: int = 1, **payload_fields
) -> dict:
    """Build a valid message on ``topic`` for the request at ``time``."""
    status = "START" if topic == "starter" else "GREAT"
    payload = {"request_time": time.isoformat(), "status": status, **payload_fields}
    return make_message(message_id, topic, payload, id_location=id_location)
