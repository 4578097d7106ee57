"""Model registry: versioned coefficients and the rules for promotion and rollback.

Every version is evaluated on observations that arrived after it was trained. A candidate is
promoted only if it outperforms the serving version on that data, and the replaced version is kept
as a fallback until the next promotion.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from aqcast.functions.numbers import root_mean_squared_error
from aqcast.operators.regression import (
    change_residual,
    product_sum_aggregates,
    solve_least_squares,
)
from aqcast.settings import Coefficients
from aqcast.sources.store import Store

_DECISIONS_SCHEMA = """batch_no int, n_rows bigint, serving_rmse double, candidate_rmse double,
    drifted boolean, action string, serving_version int,
    beta_traffic double, beta_rain double, beta_wind double, state string"""


@dataclass(frozen=True)
class PromotionRules:
    """Settings for promotion, drift detection and retraining.

    Attributes:
        min_rows: Minimum number of observations needed to train or evaluate a version.
        margin: Relative RMSE improvement needed to replace the serving version.
        drift_ratio: Ratio of the serving RMSE to its previous value above which drift is flagged.
        memory: Decay factor applied to past training data on each batch. Drift discards that data.
    """

    min_rows: int = 30
    margin: float = 0.01
    drift_ratio: float = 1.25
    memory: float = 0.8


@dataclass(frozen=True)
class ModelVersion:
    """A versioned set of coefficients; version 0 is the manually chosen baseline."""

    number: int
    coefficients: Coefficients


@dataclass(frozen=True)
class RegistryState:
    """The active versions, the last serving RMSE, and the training data's sufficient statistics."""

    serving: ModelVersion
    fallback: ModelVersion | None = None
    candidate: ModelVersion | None = None
    last_rmse: float | None = None
    sums: Mapping[str, float] | None = None

    def versions(self) -> dict[str, ModelVersion]:
        """Return the active versions, keyed by role."""
        roles = {
            "serving": self.serving,
            "fallback": self.fallback,
            "candidate": self.candidate,
        }
        return {role: version for role, version in roles.items() if version}


def decide_promotion(
    state: RegistryState, rmse: Mapping[str, float], rules: PromotionRules
) -> tuple[str, RegistryState]:
    """Return the action to take and the next state, given each version's RMSE on new data."""
    best_role = min(rmse, key=rmse.get)
    if rmse[best_role] >= rmse["serving"] * (1 - rules.margin):
        return "keep", replace(state, last_rmse=rmse["serving"])
    next_state = replace(
        state, serving=state.versions()[best_role], last_rmse=rmse[best_role]
    )
    if best_role == "fallback":
        return "roll_back", replace(next_state, fallback=None)
    return "promote", replace(next_state, fallback=state.serving)


def evaluate_and_retrain(
    state: RegistryState,
    examples: DataFrame,
    version_number: int,
    prior: Coefficients,
    rules: PromotionRules,
) -> tuple[RegistryState, dict]:
    """Evaluate the active versions on new examples, apply the rules, then train a new candidate.

    Returns the next state, whose candidate has the given ``version_number``, and the metrics to
    record.
    """
    rmse_columns = [
        root_mean_squared_error(change_residual(version.coefficients)).alias(role)
        for role, version in state.versions().items()
    ]
    aggregates = examples.agg(
        struct(*product_sum_aggregates()), struct(*rmse_columns)
    ).first()
    sums, rmse = (row.asDict() for row in aggregates)
    metrics = {
        "n_rows": sums["n_rows"],
        "serving_rmse": rmse["serving"],
        "candidate_rmse": rmse.get("candidate"),
    }
    action, drifted = "wait", False
    if sums["n_rows"] >= rules.min_rows:
        drifted = rmse["serving"] > rules.drift_ratio * (state.last_rmse or math.inf)
        action, state = decide_promotion(state, rmse, rules)

    previous_sums = {} if drifted else state.sums or {}
    sums = {
        name: (value or 0) + rules.memory * previous_sums.get(name, 0)
        for name, value in sums.items()
    }
    candidate = None
    if sums["n_rows"] >= rules.min_rows:
        columns = {name: lit(value) for name, value in sums.items()}
        sums_df = examples.sparkSession.range(1, numPartitions=1).withColumns(columns)
        candidate = ModelVersion(
            version_number,
            Coefficients(*sums_df.select(solve_least_squares(prior)).first()[0]),
        )
    state = replace(state, candidate=candidate, sums=sums)
    return state, {**metrics, "drifted": drifted, "action": action}


class ModelRegistry:
    """The ``model_registry`` table, which stores one decision per batch and its resulting state."""

    def __init__(self, store: Store, initial: Coefficients):
        self.table = store.table("model_registry", _DECISIONS_SCHEMA)
        self._initial = initial

    def state(self) -> RegistryState:
        """Return the state after the latest decision."""
        commits = self.table.commits()
        if not commits:
            return RegistryState(ModelVersion(0, self._initial))
        saved_state = json.loads(self.table.read_commit(commits[-1]).first().state)
        for role in ("serving", "fallback", "candidate"):
            if version := saved_state[role]:
                saved_state[role] = ModelVersion(
                    version["number"], Coefficients(**version["coefficients"])
                )
        return RegistryState(**saved_state)

    def record(self, commit_id: str, state: RegistryState, **metrics: object) -> None:
        """Append a decision. Services that read the registry pick it up on their next batch."""
        values = {
            "batch_no": len(self.table.commits()),
            "serving_version": state.serving.number,
            **{
                f"beta_{term}": beta
                for term, beta in asdict(state.serving.coefficients).items()
            },
            "state": json.dumps(asdict(state)),
            **metrics,
        }
        columns = [
            lit(values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in self.table.schema
        ]
        self.table.commit(
            self.table.spark.range(1, numPartitions=1).select(*columns), commit_id
        )

    def decisions(self) -> DataFrame:
        """Return all recorded decisions, without the serialized state."""
        return self.table.read().drop("state")
