"""Schemas for the input tables and for documents shared between jobs."""

# A request is identified by its city and request time.
REQUEST_KEY = ["id_location", "request_time"]
CITY_HOUR_KEY = ["id_location", "hour_ts"]

FEEDS = ("air", "traffic", "weather")

# Payload types, using the providers' field names.
AIR_READING_TYPE = """struct<
    aqi: int, co: double, no2: double, o3: double, pm10: double, pm25: double, so2: double,
    datetime: string, timestamp_local: string, timestamp_utc: string, ts: bigint>"""
WEATHER_LOCATION_TYPE = """struct<previsione_giorno: array<struct<
    data: string,
    previsione_oraria: array<struct<
        ora: string, precipitazioni: string, probabilita_prec: string,
        vento: struct<intensita: string>>>>>>"""
TRAFFIC_SPEEDS_TYPE = "struct<current_speed: double, free_flow_speed: double>"

REQUEST_KEY_DDL = "id_location bigint, request_time timestamp_ntz"
_DOCUMENT_DDL = f"doc_id bigint, {REQUEST_KEY_DDL}, stored_at timestamp_ntz"

RAW_SCHEMAS = {
    "air": f"{_DOCUMENT_DDL}, request_data array<{AIR_READING_TYPE}>",
    "traffic": f"{_DOCUMENT_DDL}, request_data {TRAFFIC_SPEEDS_TYPE}",
    "weather": f"{_DOCUMENT_DDL}, request_data struct<localita: {WEATHER_LOCATION_TYPE}>",
}

PREPARED_SCHEMAS = {
    "air": f"{REQUEST_KEY_DDL}, entries array<struct<hour_key: string, aqi: int>>",
    "traffic": f"""{REQUEST_KEY_DDL},
        entries array<struct<hour_key: string, day_name: string, traffic: double>>""",
    "weather": f"""{REQUEST_KEY_DDL}, entries array<struct<
        hour_key: string, precip: double, precip_prob: double, wind: double>>""",
}

FORECAST_SCHEMA = (
    f"{_DOCUMENT_DDL}, predictions array<double>, exp_traffic array<double>"
)

INPUT_SCHEMAS = {
    "cities": """line_no bigint, localita string, prov string, id_localita bigint,
        lat string, lon string""",
    "traffic_profile": "day_type string, hourly_levels string",
    "forecast_requests": """request_id bigint, request_time timestamp_ntz, id_location bigint,
        status string""",
    "topic_messages": """message_id bigint, topic string, partition_no int, offset_no bigint,
        sent_at timestamp_ntz, id_location bigint, payload binary""",
    "feed_responses": f"""response_id bigint, {REQUEST_KEY_DDL}, feed string,
        landed_at timestamp_ntz, http_status int, body string""",
    "raw_air": RAW_SCHEMAS["air"],
    "raw_traffic": RAW_SCHEMAS["traffic"],
    "raw_weather": RAW_SCHEMAS["weather"],
    "prior_forecasts": FORECAST_SCHEMA,
    "traffic_samples": f"sample_id bigint, {REQUEST_KEY_DDL}, request_data {TRAFFIC_SPEEDS_TYPE}",
    "provider_playback": f"""playback_id bigint, {REQUEST_KEY_DDL}, feed string, attempt_no int,
        http_status int, body string""",
    "json_files": "file_name string, id_location bigint, feed string, body string",
}
