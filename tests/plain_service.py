"""Naive reference implementation of the service, used to verify the Spark jobs."""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

from aqcast.settings import MAX_CACHE_AGE
from tests.builders import write_tables
from tests.compare import database, run_sql_statement


def _get_typed_field(value: object, name: str, *types: type) -> object:
    field_value = value.get(name) if isinstance(value, dict) else None
    return field_value if type(field_value) in types else None


def _get_text_field(value: object, name: str) -> str | None:
    field_value = _get_typed_field(value, name, str, int, float)
    return None if field_value is None else str(field_value)


def _parse_list_field(value: object, name: str, parse_item) -> list | None:
    items = _get_typed_field(value, name, list)
    return items and [parse_item(item) for item in items]


def _parse_weather_hour(entry: object) -> dict:
    fields = {
        name: _get_text_field(entry, name)
        for name in ("ora", "precipitazioni", "probabilita_prec")
    }
    return fields | {
        "vento": {
            "intensita": _get_text_field(
                _get_typed_field(entry, "vento", dict), "intensita"
            )
        }
    }


def _parse_weather_day(day: object) -> dict:
    hours = _parse_list_field(day, "previsione_oraria", _parse_weather_hour)
    return {"data": _get_text_field(day, "data"), "previsione_oraria": hours}


def _parse_air_reading(entry: object) -> dict:
    return {
        "aqi": _get_typed_field(entry, "aqi", int),
        "datetime": _get_text_field(entry, "datetime"),
    }


def _parse_payload(feed: str, body: dict) -> object:
    if feed == "air":
        return _parse_list_field(body, "data", _parse_air_reading)
    if feed == "weather":
        days = _parse_list_field(
            body.get("localita"), "previsione_giorno", _parse_weather_day
        )
        return {"localita": {"previsione_giorno": days}}
    return {
        "current_speed": _get_typed_field(
            body["flowSegmentData"], "currentSpeed", int, float
        ),
        "free_flow_speed": _get_typed_field(
            body["flowSegmentData"], "freeFlowSpeed", int, float
        ),
    }


def key_of(row: dict) -> tuple:
    """Return the row's request key: (id_location, request_time)."""
    return row["id_location"], row["request_time"]


class ReferenceService:
    """Merges responses into the raw tables in Python, then computes forecasts in SQL."""

    def __init__(self, data_dir: str, scratch_dir: Path):
        tables = {
            name: database(data_dir).table(name).to_arrow_table().to_pylist()
            for name in ("raw_air", "raw_traffic", "raw_weather", "traffic_profile")
        }
        for row in run_sql_statement("chosen_responses", data_dir).to_pylist():
            documents = tables[f"raw_{row['feed']}"]
            if key_of(row) not in map(key_of, documents):
                payload = _parse_payload(row["feed"], json.loads(row["document"]))
                documents.append(
                    row | {"doc_id": row["response_id"], "request_data": payload}
                )
        merged_dir = write_tables(scratch_dir, **tables)
        readiness = run_sql_statement("forecast_readiness", merged_dir).to_pylist()
        self.verdicts = {key_of(row): row["verdict"] for row in readiness}
        self.steps = defaultdict(list)
        for row in (
            run_sql_statement("aqi_forecast", merged_dir).sort_by("step").to_pylist()
        ):
            self.steps[key_of(row)].append(row)

    def answer(self, requests: Iterable[tuple]) -> Iterator[tuple]:
        """Yield (outcome, source request time, forecast steps) for each request, in order."""
        latest_by_city = {}
        for id_location, time in requests:
            cached_time = latest_by_city.get(id_location)
            verdict = self.verdicts.get((id_location, time), "missing_feed")
            if cached_time and abs(time - cached_time) < MAX_CACHE_AGE:
                yield "cached", cached_time, self.steps[id_location, cached_time]
            elif verdict == "ready":
                latest_by_city[id_location] = max(time, cached_time or time)
                yield "computed", time, self.steps[id_location, time]
            else:
                yield verdict, None, []
