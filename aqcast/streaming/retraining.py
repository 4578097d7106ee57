"""Online retraining of the model coefficients while the service is running."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aqcast.functions.arrays import zip_arrays
from aqcast.models.registry import PromotionRules, ModelRegistry, evaluate_and_retrain
from aqcast.operators.documents import time_span
from aqcast.operators.history import (
    air_history,
    build_hourly_facts,
    merge_weather_reports,
    extract_weather_reports,
)
from aqcast.operators.regression import TERMS, with_regression_terms
from aqcast.operators.samples import hourly_levels
from aqcast.settings import CORE_MODEL, Model, StreamSettings
from aqcast.sources.folders import checkpointed
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import CITY_HOUR_KEY
from aqcast.sources.store import BY_HOUR_DATE
from aqcast.streaming.job import StreamJob

_EXAMPLE_SCHEMA = """id_location bigint, hour_ts timestamp_ntz,
    traffic double, rain double, wind double, change double"""


def _build_training_examples(air_documents: DataFrame, inputs: Inputs) -> DataFrame:
    """Return the documents' hourly AQI changes, joined with each hour's weather and traffic."""
    air_readings = checkpointed(air_history(air_documents))
    first_hour, last_hour = time_span(air_readings, "hour_ts")
    inputs = inputs.during(
        first_hour - timedelta(hours=CORE_MODEL.horizon), last_hour + timedelta(hours=1)
    )
    raw_weather = inputs.read_for_parsing("raw_weather")
    traffic = hourly_levels(inputs.read("traffic_samples"))
    facts = build_hourly_facts(
        air_readings,
        merge_weather_reports(extract_weather_reports(raw_weather)),
        traffic,
    )
    return with_regression_terms(facts.where("complete")).select(
        *CITY_HOUR_KEY, *TERMS, "change"
    )


def model_retrain_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    model: Model = CORE_MODEL,
    rules: PromotionRules = PromotionRules(),
    n_batches: int = 3,
) -> DataFrame:
    """Retrain the coefficients as air readings stream in, and promote or roll back versions.

    Each city-hour is processed once: first to evaluate the previously trained versions, then to
    train the next one. Decisions are written to ``model_registry``, which a running compute manager
    reads when its ``registry_dir`` is this job's output directory. Returns one decision per batch.
    """
    job = StreamJob("retraining", spark, data_dir, output_dir, settings)
    registry = ModelRegistry(job.store, model.coefficients)
    examples_table = job.store.table("training_examples", _EXAMPLE_SCHEMA, BY_HOUR_DATE)

    def process_batch(documents: DataFrame, commit_id: str) -> None:
        if registry.table.holds(commit_id):
            return
        examples = checkpointed(_build_training_examples(documents, job.inputs))
        examples_table.commit(
            examples_table.unseen(
                examples, CITY_HOUR_KEY, BY_HOUR_DATE.values_in(examples)
            ),
            commit_id,
        )
        batch_number = len(registry.table.commits()) + 1
        state, metrics = evaluate_and_retrain(
            registry.state(),
            examples_table.read_commit(commit_id),
            batch_number,
            model.coefficients,
            rules,
        )
        registry.record(commit_id, state, **metrics)

    def drop_pollutant_fields(documents: DataFrame) -> DataFrame:
        aqi_fields = {name: col("request_data")[name] for name in ("datetime", "aqi")}
        return documents.withColumn("request_data", zip_arrays(**aqi_fields))

    job.run_in_order(
        "raw_air", "doc_id", n_batches, process_batch, narrow=drop_pollutant_fields
    )
    return registry.decisions()
