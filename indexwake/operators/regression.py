"""Ordinary least squares per group, from covariances that Spark aggregates map-side."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, pandas_udf

from indexwake.functions.numbers import has_variation
from indexwake.functions.sql import alias_expressions

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-11

_FIT_SCHEMA = "coefficients array<double>, std_errors array<double>, r_squared double"


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target: str, predictors: Sequence[str]
) -> DataFrame:
    """Regress ``target`` on an intercept and ``predictors`` per group. Inputs must be non-null.

    Returns the keys, ``observation_count``, ``r_squared`` (null for a constant target), and
    ``coefficients`` and classical ``std_errors`` as arrays with the intercept first. All results
    except the count are null if the fit has no unique solution or no residual degrees of freedom.
    """
    variables = [*predictors, target]
    covariances = [
        f"IF({has_variation(left)} AND {has_variation(right)}, covar_pop({left}, {right}), 0D)"
        for index, left in enumerate(variables)
        for right in variables[index:]
    ]
    moments = df.groupBy(*keys).agg(
        *alias_expressions(
            observation_count="count(*)",
            means=f"array({', '.join(f'avg({variable})' for variable in variables)})",
            covariances=f"array({', '.join(covariances)})",
        )
    )
    fit = pandas_udf(_solve_groups, _FIT_SCHEMA)(
        "observation_count", "means", "covariances"
    )
    return moments.select(*keys, "observation_count", inline(array(fit)))


def _solve_groups(
    counts: pd.Series, means: pd.Series, covariances: pd.Series
) -> pd.DataFrame:
    fits = map(_solve, counts, means, covariances)
    return pd.DataFrame(fits, columns=["coefficients", "std_errors", "r_squared"])


def _solve(count: int, means: np.ndarray, upper_triangle: np.ndarray) -> tuple:
    """Solve the normal equations for one group using standardized predictors."""
    num_variables = len(means)
    covariance = np.zeros((num_variables, num_variables))
    covariance[np.triu_indices(num_variables)] = upper_triangle
    covariance += np.triu(covariance, 1).T
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    var_y = covariance[-1, -1]

    std_devs = np.sqrt(np.diag(cov_xx))
    if count <= num_variables or not (np.isfinite(covariance).all() and std_devs.all()):
        return None, None, None
    scale = np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(cov_xx / scale)[0] < COLLINEARITY_TOLERANCE:
        return None, None, None

    cov_xx_inv = np.linalg.inv(cov_xx / scale) / scale
    slopes = cov_xx_inv @ cov_xy
    explained_variance = min(slopes @ cov_xy, var_y)
    variance_factors = np.append(
        1 + means[:-1] @ cov_xx_inv @ means[:-1], np.diag(cov_xx_inv)
    )
    return (
        np.append(means[-1] - slopes @ means[:-1], slopes),
        np.sqrt(
            variance_factors * (var_y - explained_variance) / (count - num_variables)
        ),
        explained_variance / var_y if var_y else None,
    )
