"""Derived tables shared by the batch jobs, and a writer for the forecast store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from aqcast.operators.bundles import bundle_feeds, select_ready_bundles
from aqcast.operators.forecasts import (
    build_forecast_documents,
    explode_forecast_steps,
    get_max_doc_id,
    with_forecast,
)
from aqcast.operators.history import (
    air_history,
    build_hourly_facts,
    merge_weather_reports,
    extract_weather_reports,
)
from aqcast.operators.keyed import union_by_name
from aqcast.operators.samples import hourly_levels
from aqcast.settings import Model
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import FEEDS, REQUEST_KEY
from aqcast.sources.store import Store


def read_raw_document_keys(inputs: Inputs) -> DataFrame:
    """Read the request key, ``feed`` and ``doc_id`` of every raw document, skipping the payloads."""
    return union_by_name(
        *[
            inputs.read(f"raw_{feed}").select(
                *REQUEST_KEY, lit(feed).alias("feed"), "doc_id"
            )
            for feed in FEEDS
        ]
    )


def last_forecast_id(inputs: Inputs, store: Store) -> int:
    """Return the maximum document id across prior and newly stored forecasts."""
    prior_dfs = (
        [inputs.read("prior_forecasts")] if inputs.holds("prior_forecasts") else []
    )
    return get_max_doc_id(store.forecasts().read(), *prior_dfs)


class ForecastWriter:
    """Appends forecasts to the store, with ids that increase monotonically across commits.

    The full store is scanned for the maximum id only once; later writes scan just the last commit.
    """

    def __init__(self, inputs: Inputs, store: Store):
        self._inputs, self._store = inputs, store
        self._last_commit: str | None = None
        self._last_id = 0

    def commit(self, ready_df: DataFrame, model: Model, commit_name: str) -> None:
        """Write forecasts for the ready bundles, unless a commit with this name already exists."""
        table = self._store.forecasts()
        if self._last_commit is None:
            self._last_id = last_forecast_id(self._inputs, self._store)
        else:
            last_commit_df = table.read_commit(self._last_commit)
            self._last_id = get_max_doc_id(last_commit_df, at_least=self._last_id)
        table.commit(
            build_forecast_documents(ready_df, self._last_id, model), commit_name
        )
        self._last_commit = commit_name


def load_stored_bundles(inputs: Inputs, model: Model) -> DataFrame:
    """Load the feed bundle for every request in the raw tables."""
    return bundle_feeds(inputs.raw_documents(), inputs.usual_traffic(model), model)


def ready_requests(inputs: Inputs, model: Model) -> DataFrame:
    """Load the bundles that are ready to forecast."""
    return select_ready_bundles(load_stored_bundles(inputs, model))


def compute_forecast_steps(inputs: Inputs, model: Model) -> DataFrame:
    """Return one row per ready request and forecast step, including the seed."""
    return explode_forecast_steps(with_forecast(ready_requests(inputs, model), model))


def load_observed_air(inputs: Inputs, pollutants: Sequence[str] = ()) -> DataFrame:
    """Load the observed AQI and the given pollutants per city and hour."""
    return air_history(inputs.read_for_parsing("raw_air"), pollutants)


def load_sampled_traffic(inputs: Inputs) -> DataFrame:
    """Load the measured congestion level per city and hour."""
    return hourly_levels(inputs.read("traffic_samples"))


def load_observed_facts(inputs: Inputs) -> DataFrame:
    """Load observed AQI, weather and traffic, joined by city and hour."""
    weather_df = merge_weather_reports(
        extract_weather_reports(inputs.read_for_parsing("raw_weather"))
    )
    return build_hourly_facts(
        load_observed_air(inputs), weather_df, load_sampled_traffic(inputs)
    )
