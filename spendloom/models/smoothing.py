"""Vectorised least-squares exponential smoothing for many short series.

Holt's method (Holt 1957) predicts each month as level + trend. Given the error e, it updates the
level to the prediction plus alpha * e, and the trend by alpha * beta * e. For fixed weights the
errors are linear in the initial state, so the optimal initial state is solved in closed form and
only the weights are grid-searched, with 0 <= beta <= alpha <= 1.

All arithmetic is element-wise, so a fit never depends on the other series in its batch.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module's functions by value, so executors need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARAMETERS = ("alpha", "beta", "level0", "trend0", "final_level", "final_trend", "sse")
_FIT_SCHEMA = (
    ", ".join(f"{name} double" for name in _PARAMETERS) + ", residuals array<double>"
)

# Maximum elements (months x series x weight pairs) per chunk, sized to fit in the CPU cache.
_MAX_MATRIX_CELLS = 200_000


def fit_smoothing(
    values: Column, with_trend: bool = True, grid_steps: int = 10
) -> Column:
    """Fit each array of at least two values and return its parameters and ``residuals``.

    Weights are multiples of 1/``grid_steps``. Without a trend this is simple exponential
    smoothing. Returns null for a null or shorter array.
    """
    weight_grid = [
        (a, b) for a in range(grid_steps + 1) for b in range(a + 1 if with_trend else 1)
    ]
    alpha, beta = np.array(weight_grid).T / grid_steps

    @F.arrow_udf(_FIT_SCHEMA)
    def fit_smoothing_batch(series: pa.Array) -> pa.Array:
        return _fit_batch(series, alpha, beta, with_trend)

    return fit_smoothing_batch(values)


def _fit_batch(
    series: pa.Array, alpha: np.ndarray, beta: np.ndarray, with_trend: bool
) -> pa.Array:
    """Fit an Arrow batch, vectorising over series of equal length."""
    lengths = series.value_lengths().fill_null(0).to_numpy()
    starts = np.cumsum(lengths) - lengths
    values = series.flatten().to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(lengths - 1, 0))])
    parameters = np.zeros((len(_PARAMETERS), len(series)))
    residuals = np.zeros(offsets[-1])
    for length in np.unique(lengths[lengths > 1]):
        row_indices = np.flatnonzero(lengths == length)
        months = np.arange(length)[:, None]
        chunk_size = max(_MAX_MATRIX_CELLS // (length * len(alpha)), 1)
        for chunk in np.split(
            row_indices, range(chunk_size, len(row_indices), chunk_size)
        ):
            fitted_params, errors = _fit(
                values[starts[chunk] + months], alpha, beta, with_trend
            )
            parameters[:, chunk] = fitted_params
            residuals[offsets[chunk] + months[:-1]] = errors[1:]
    columns = [*map(pa.array, parameters), pa.ListArray.from_arrays(offsets, residuals)]
    names = [*_PARAMETERS, "residuals"]
    return pa.StructArray.from_arrays(columns, names, mask=pa.array(lengths < 2))


def _fit(values: np.ndarray, alpha: np.ndarray, beta: np.ndarray, with_trend: bool):
    """Return the fitted parameters and one-step-ahead errors for a months x series matrix."""
    origin = values[0]
    centred = values - origin
    zeros = np.zeros((len(values), 1, 1))
    # Errors from a zero initial state, and their response to a unit of initial level or trend.
    errors = _smooth(centred[:, :, None], alpha, beta, 0.0, 0.0)[0]
    level_response = _smooth(zeros, alpha, beta, 1.0, 0.0)[0]
    trend_response = _smooth(zeros, alpha, beta, 0.0, 1.0)[0]

    def solve_least_squares(target: np.ndarray, basis: np.ndarray) -> np.ndarray:
        return -(target * basis).sum(axis=0) / (basis * basis).sum(axis=0)

    trend = np.zeros(errors.shape[1:])
    if with_trend:
        trend = solve_least_squares(
            errors,
            trend_response
            + solve_least_squares(trend_response, level_response) * level_response,
        )
        errors += trend * trend_response
    level = solve_least_squares(errors, level_response)
    errors += level * level_response
    sse = (errors * errors).sum(axis=0)

    # Break ties within floating-point tolerance by taking the first fit, with the smallest weights.
    best = (sse <= sse.min(axis=1, keepdims=True) * (1 + 1e-9) + 1e-9).argmax(axis=1)
    best_indices = np.arange(len(best)), best
    alpha = alpha[best]
    beta = beta[best]
    level = level[best_indices]
    trend = trend[best_indices]
    errors, final_level, final_trend = _smooth(centred, alpha, beta, level, trend)
    fitted_params = (
        alpha,
        beta,
        level + origin,
        trend,
        final_level + origin,
        final_trend,
        sse[best_indices],
    )
    return fitted_params, errors


def _smooth(values: np.ndarray, alpha: np.ndarray, beta: np.ndarray, level, trend):
    """Return the one-step-ahead errors along the first axis, and the final level and trend."""
    errors = np.empty(
        (len(values), *np.broadcast_shapes(values.shape[1:], alpha.shape))
    )
    for month, actual in enumerate(values):
        predicted = level + trend
        errors[month] = actual - predicted
        level = predicted + alpha * errors[month]
        trend = trend + alpha * beta * errors[month]
    return errors, level, trend
