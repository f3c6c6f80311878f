"""Ordinary least squares from one aggregate of products.

The rows are read once; means and covariances of a few columns are all that leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from textlens.operators.scaling import covariance

# Correlation matrices with a smaller eigenvalue than this count as dependent.
_DEPENDENT = 1e-10


def least_squares(rows: DataFrame, target: str, traits: Sequence[str]) -> DataFrame:
    """Regress ``target`` on an intercept and the traits: ``term, coefficient, std_error, n, r_squared``.

    Traits with one value throughout are left out. ``std_error`` is the classical one; it is
    null if rows do not exceed terms. It is also null if traits depend on each other, and the coefficients
    are then the smallest that fit best. ``r_squared`` is null if the target never varies. No rows: no terms.
    """
    spark, schema = rows.sparkSession, "term string, coefficient double, std_error double, n long, r_squared double"
    mean, products, n = covariance(rows, [*traits, target])
    if not n:
        return spark.createDataFrame([], schema)
    used = [i for i in range(len(traits)) if products[i, i] > 0]
    spread = np.sqrt(np.diag(products)[used])
    related = products[np.ix_(used, used)] / np.outer(spread, spread)
    free = n - len(used) - 1
    independent = free > 0 and (not used or np.linalg.eigvalsh(related)[0] > _DEPENDENT)
    inverse = np.linalg.pinv(related, rcond=_DEPENDENT, hermitian=True) / np.outer(spread, spread)
    slopes = inverse @ products[used, -1]
    total = products[-1, -1]
    missed = max(total - slopes @ products[used, -1], 0.0)
    coefficients = [mean[-1] - slopes @ mean[used], *slopes]
    errors = [None] * len(coefficients)
    if independent:
        noise = missed * (n - 1) / free
        around = mean[used] @ inverse @ mean[used] / (n - 1)
        errors = np.sqrt(noise * np.array([1 / n + around, *np.diag(inverse) / (n - 1)])).tolist()
    fit = float(1 - missed / total) if total > 0 else None
    names = ["intercept", *[traits[i] for i in used]]
    return spark.createDataFrame(
        [(name, float(c), e, n, fit) for name, c, e in zip(names, coefficients, errors)], schema)
