"""L2-regularized logistic regression for whether a newly announced action outperforms its hedge.

Every feature is known at announcement time and has low cardinality. Spark therefore aggregates any
number of actions into at most a thousand groups in one pass, and fitting on their integer counts
is exactly reproducible.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from indexwake.functions.sql import assign, double, alias_expressions
from indexwake.study.enrichment import HAS_EXCESS

# Action features at roughly unit scale. Trade sizes and notice periods use log2 buckets.
_BASE_FEATURES = (
    "event_type = 'annual'",
    "event_type NOT IN ('annual', 'adhoc')",
    "IF(trade_est_mm > 0, greatest(-6, least(6, round(log2(trade_est_mm)) - 6)) / 3, 0)",
    "(least(7, round(log2(1 + greatest(0, datediff(eff_date, ann_date))))) - 3) / 2",
)
_SIDE_CONDITIONS = ("action = 'add'", "action <> 'add'")

# Prior standard deviation of each coefficient, in log odds. The per-side intercepts have weak
# priors and the rest are strongly regularized, so a short history predicts the base rates.
_FEATURES = {
    **{f"double({side})": 3.0 for side in _SIDE_CONDITIONS},
    **{
        f"double({side}) * coalesce(double({feature}), 0)": 0.1
        for side in _SIDE_CONDITIONS
        for feature in _BASE_FEATURES
    },
}
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class WinModel:
    """Fitted log-odds coefficients, one per feature."""

    coefficients: tuple[float, ...]

    @classmethod
    def fit(cls, enriched: DataFrame) -> "WinModel":
        """Fit on actions that have an excess return. If there are none, every prediction is 0.5."""
        groups = sorted(
            enriched.filter(HAS_EXCESS)
            .selectExpr(f"array({', '.join(_FEATURES)}) AS features", "excess_return")
            .groupBy("features")
            .agg(
                *alias_expressions(
                    trials="count(*)", wins="count_if(excess_return > 0)"
                )
            )
            .collect()
        )
        features = np.array([group.features for group in groups]).reshape(
            -1, len(_FEATURES)
        )
        trials, wins = (
            np.array([group[name] for group in groups]) for name in ("trials", "wins")
        )
        penalty = np.diag([prior_std**-2 for prior_std in _FEATURES.values()])

        coefficients = np.zeros(len(_FEATURES))
        for _ in range(_NEWTON_STEPS):
            probability = 1 / (1 + np.exp(-features @ coefficients))
            gradient = (
                features.T @ (wins - trials * probability) - penalty @ coefficients
            )
            neg_hessian = (
                features.T * trials * probability * (1 - probability)
            ) @ features + penalty
            coefficients += np.linalg.solve(neg_hessian, gradient)
        return cls(tuple(coefficients.tolist()))

    def score(self, actions: DataFrame) -> DataFrame:
        """Add a ``win_probability`` column. No price data is required."""
        terms = zip(map(double, self.coefficients), _FEATURES, strict=True)
        log_odds = " + ".join(
            f"{coefficient} * {feature}" for coefficient, feature in terms
        )
        return assign(actions, win_probability=f"1 / (1 + exp(-({log_odds})))")
