"""Coefficient calibration on full forecasts, accounting for the AQI floor.

Between points where it is clamped to the floor, a forecast is linear in the coefficients, so
Gauss-Newton steps converge quickly. Each iteration also perturbs every coefficient, which handles
non-differentiable points and confirms that the result is a minimum. An iteration scores all its
candidates in one pass and collects only aggregated sums.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, lit, sequence, struct

from aqcast.operators.history import with_observed_aqi
from aqcast.operators.regression import TERMS
from aqcast.operators.scenarios import term_arrays, stack_term_arrays
from aqcast.operators.series import request_hour_plus
from aqcast.settings import Model
from aqcast.sources.folders import checkpointed
from aqcast.sources.schemas import REQUEST_KEY

# The smallest meaningful changes to the traffic, rain and wind coefficients.
_PERTURBATIONS = np.diag([0.5, 0.002, 0.005])
_PERTURBATION_SCALES = (1, -1, 8, -8)
_STEP_SIZES = (2.0, 1.0, 0.5, 0.2)
_MIN_GAIN = 1e-4


@dataclass(frozen=True)
class Score:
    """The RMSE of a set of coefficients, and the Gauss-Newton step from them."""

    weights: np.ndarray
    n_pairs: int
    rmse: float
    step: np.ndarray


def build_calibration_cases(
    requests: DataFrame, history: DataFrame, model: Model
) -> DataFrame:
    """Return the seed AQI, per-slot inputs and observed AQI of each request with observations."""
    inputs = checkpointed(
        requests.select(*REQUEST_KEY, "request_hour", "seed_aqi", *term_arrays())
    )
    steps = inputs.withColumn(
        "step", explode(sequence(lit(1), lit(model.n_slots)))
    ).select(*REQUEST_KEY, "step", request_hour_plus(col("step")).alias("forecast_ts"))
    observed = (
        with_observed_aqi(steps, history)
        .groupBy(*REQUEST_KEY)
        .agg(collect_list(struct("step", "observed_aqi")).alias("observed"))
    )
    return checkpointed(
        inputs.join(observed, REQUEST_KEY).select("seed_aqi", *TERMS, "observed")
    )


def _aggregate_error_sums(
    cases: pa.RecordBatch, candidates: np.ndarray, floor: float
) -> np.ndarray:
    """Return each candidate's observation count and flat 4x4 Gram matrix of [Jacobian, error]."""
    n_cases = len(cases)
    inputs = stack_term_arrays(cases)
    observations = cases["observed"].flatten()
    observed_aqi = np.full((len(inputs) + 1, n_cases), np.nan)
    case_indices = np.repeat(
        np.arange(n_cases), cases["observed"].value_lengths().to_numpy()
    )
    observed_aqi[observations.field("step").to_numpy(), case_indices] = (
        observations.field("observed_aqi").to_numpy()
    )

    aqi = np.tile(cases["seed_aqi"].to_numpy(), (len(candidates), 1))
    jacobian = np.zeros((len(candidates), len(TERMS), n_cases))
    gram = np.zeros((len(candidates), len(TERMS) + 1, len(TERMS) + 1))
    for step_inputs, actual in zip(inputs, observed_aqi[1:]):
        aqi += candidates @ step_inputs
        jacobian += step_inputs
        jacobian *= (aqi >= floor)[:, None, :]
        np.maximum(aqi, floor, out=aqi)
        is_observed = ~np.isnan(actual)
        augmented = (
            np.concatenate(
                [jacobian, (aqi - np.nan_to_num(actual))[:, None, :]], axis=1
            )
            * is_observed
        )
        gram += augmented @ augmented.transpose(0, 2, 1)
    return np.column_stack(
        [np.full(len(candidates), len(observations)), gram.reshape(len(aqi), -1)]
    )


def _score_candidates(
    cases: DataFrame, candidates: np.ndarray, floor: float
) -> list[Score]:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_sums = [
            _aggregate_error_sums(batch, candidates, floor)
            for batch in batches
            if len(batch)
        ]
        if batch_sums:
            sums = np.sum(batch_sums, axis=0).ravel()
            yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    partial_sums = cases.mapInArrow(sum_partition, "place bigint, part double")
    sums = np.array(
        [
            total
            for _, total in sorted(partial_sums.groupBy("place").sum("part").collect())
        ]
    )
    scores = []
    for weights, row in zip(candidates, sums.reshape(-1, 17)):
        gram = row[1:].reshape(4, 4)
        step = -np.linalg.lstsq(gram[:3, :3], gram[:3, 3])[0]
        scores.append(
            Score(weights, int(row[0]), float(np.sqrt(gram[3, 3] / row[0])), step)
        )
    return scores


def calibrate(cases: DataFrame, model: Model) -> tuple[Score, Score] | None:
    """Return the scores of the current and tuned coefficients, or ``None`` if there are no cases."""
    floor = -np.inf if model.floor is None else model.floor
    initial_scores = _score_candidates(
        cases, np.array([astuple(model.coefficients), (0, 0, 0)], dtype=float), floor
    )
    if not initial_scores:
        return None
    best = min(initial_scores, key=lambda score: score.rmse)
    while True:
        deltas = [step_size * best.step for step_size in _STEP_SIZES]
        deltas += [
            scale * perturbation
            for scale in _PERTURBATION_SCALES
            for perturbation in _PERTURBATIONS
        ]
        trial = min(
            _score_candidates(cases, best.weights + deltas, floor),
            key=lambda score: score.rmse,
        )
        if not trial.rmse < best.rmse * (1 - _MIN_GAIN):
            return initial_scores[0], best
        best = trial
