"""Vectorised forecasting under many sets of coefficients at once.

Spark interprets array folds one element at a time. That is cheap for one forecast per request but
not for dozens, so each task uses NumPy to process a whole batch of requests and scenarios together.
Terms are added in the same order as in ``forecast_core``, so the results are identical.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform

from aqcast.operators.regression import TERMS
from aqcast.settings import Coefficients

_SCENARIO_RESULT_SCHEMA = (
    "id_location bigint, scenario int, mean_aqi double, peak_aqi double, n_bad bigint"
)


def term_arrays() -> list[Column]:
    """Return the unweighted hourly ``traffic``, ``rain`` and ``wind`` arrays of a ready bundle."""
    rain = transform("hours", lambda hour: hour["precip"] * hour["precip_prob"])
    return [col("traffic"), rain.alias("rain"), col("hours.wind")]


def stack_term_arrays(batch: pa.RecordBatch) -> np.ndarray:
    """Stack the ``term_arrays`` of a non-empty batch into an array of shape (hour, term, request)."""
    term_matrices = [
        batch[term].flatten().to_numpy().reshape(len(batch), -1) for term in TERMS
    ]
    return np.ascontiguousarray(np.stack(term_matrices).transpose(2, 0, 1))


def run_scenarios(
    ready_df: DataFrame,
    scenarios: Sequence[Coefficients],
    floor: float | None,
    aqi_threshold: float,
) -> DataFrame:
    """Compute mean AQI, peak AQI and the number of steps above ``aqi_threshold``.

    Returns one row per request and scenario. The seed step is excluded.
    """
    weights = np.array([astuple(scenario) for scenario in scenarios], dtype=float)

    def simulate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            terms_by_hour = stack_term_arrays(batch)
            aqi = np.tile(batch["seed_aqi"].to_numpy(), (len(weights), 1))
            aqi_sum = np.zeros(aqi.shape)
            peak_aqi = np.full(aqi.shape, -np.inf)
            n_exceedances = np.zeros(aqi.shape, np.int64)
            for hour_terms in terms_by_hour:
                for weight, term in zip(weights.T, hour_terms):
                    aqi += np.outer(weight, term)
                if floor is not None:
                    np.maximum(aqi, floor, out=aqi)
                aqi_sum += aqi
                n_exceedances += aqi > aqi_threshold
                np.maximum(peak_aqi, aqi, out=peak_aqi)
            yield pa.record_batch(
                {
                    "id_location": np.tile(
                        batch["id_location"].to_numpy(), len(weights)
                    ),
                    "scenario": np.arange(len(weights), dtype=np.int32).repeat(
                        len(batch)
                    ),
                    "mean_aqi": aqi_sum.ravel() / len(terms_by_hour),
                    "peak_aqi": peak_aqi.ravel(),
                    "n_bad": n_exceedances.ravel(),
                }
            )

    return ready_df.select("id_location", "seed_aqi", *term_arrays()).mapInArrow(
        simulate_batches, _SCENARIO_RESULT_SCHEMA
    )
