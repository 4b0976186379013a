"""Unsupervised multivariate anomaly detection on transaction features, independent of the rules."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from tidegate.functions.literals import literal
from tidegate.functions.numbers import signed_log
from tidegate.schemas import FEATURES

ANOMALY_FEATURES = (
    "withdrawal_ratio",
    "withdrawal_deviation",
    "passthrough_turnover",
    "session_risk_score",
    "structuring_velocity",
    "device_density",
    "account_maturity",
    "destination_age_hours",
)
# Added to the diagonal so that the covariance matrix stays invertible when a feature is constant.
RIDGE = 0.000001
# The 99.9th percentile of the chi-squared distribution with eight degrees of freedom.
OUTLIER_THRESHOLD = 26.12


def compute_anomaly_scores(features: DataFrame) -> DataFrame:
    """Score each row by its squared Mahalanobis distance from the dataset mean.

    One aggregation computes the means and covariances. The distance is then a column expression.
    """
    log_features = features.selectExpr(
        *FEATURES.key, *(f"{signed_log(name)} AS {name}" for name in ANOMALY_FEATURES)
    )
    n_features = len(ANOMALY_FEATURES)
    moments = log_features.selectExpr(
        *(f"avg({name})" for name in ANOMALY_FEATURES),
        *(
            f"covar_pop({a}, {b})"
            for a, b in combinations_with_replacement(ANOMALY_FEATURES, 2)
        ),
    ).first()
    moments = [value or 0.0 for value in moments]
    upper_triangle = np.zeros((n_features, n_features))
    upper_triangle[np.triu_indices(n_features)] = moments[n_features:]
    covariance = (
        upper_triangle + np.triu(upper_triangle, 1).T + RIDGE * np.eye(n_features)
    )
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance))

    centred_df = log_features.selectExpr(
        *FEATURES.key,
        *(
            f"{name} - {literal(mean)} AS {name}"
            for name, mean in zip(ANOMALY_FEATURES, moments)
        ),
    )
    whitened_exprs = (
        " + ".join(
            f"{literal(weight)} * {name}"
            for name, weight in zip(ANOMALY_FEATURES, row[: i + 1])
        )
        for i, row in enumerate(whitening_matrix.tolist())
    )
    distance_sql = " + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)
    scored_df = centred_df.selectExpr(*FEATURES.key, f"{distance_sql} AS anomaly_score")
    return scored_df.selectExpr(
        "*", f"anomaly_score > {OUTLIER_THRESHOLD}D AS is_outlier"
    )
