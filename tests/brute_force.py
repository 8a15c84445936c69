"""Brute-force pandas reference implementations of the linear model and its forecasts."""

from collections.abc import Callable

import numpy as np
import pandas as pd

HOUR = pd.Timedelta(hours=1)


def inputs(ts: pd.Timestamp, past_loads: list[float]) -> list[float]:
    """Return the 17 features for a reading at ``ts``, given the preceding ``past_loads``."""
    angles = (2 * np.pi * ts.hour / 24, 2 * np.pi * ts.month / 12)
    features = [ts.hour, ts.day, ts.month, ts.weekday(), ts.weekday() > 4]
    features += [trig_fn(angle) for angle in angles for trig_fn in (np.sin, np.cos)]
    features += [past_loads[-lag] for lag in (1, 2, 3, 24)]
    for window in (3, 24):
        features += [
            np.mean(past_loads[-window:]),
            np.std(past_loads[-window:], ddof=1),
        ]
    return features


def least_squares(x: np.ndarray, y: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Fit minimum-norm least-squares coefficients and return a prediction function."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-11)[0]
    return (
        lambda x_new: (np.asarray(x_new, float) - x.mean(axis=0)) @ coefficients
        + y.mean()
    )


def forecast(
    model: Callable, series: pd.DataFrame, horizon: int
) -> dict[pd.Timestamp, float]:
    """Forecast recursively from the end of one meter's series, which must be sorted by time."""
    loads = list(series.active_power)
    timestamps = [series.ts.iloc[-1] + HOUR * step for step in range(1, horizon + 1)]
    for ts in timestamps:
        loads.append(model(inputs(ts, loads)))
    return dict(zip(timestamps, loads[-horizon:]))
