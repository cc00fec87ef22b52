"""Turning a raw measure into a probability."""

from __future__ import annotations

import numpy as np


def fit_logistic(measure: np.ndarray, truth: np.ndarray, weight: np.ndarray | None = None, rounds: int = 50) -> tuple[float, float]:
    """Intercept and slope of the logistic curve that best tells ``truth`` (0 or 1) from ``measure``.

    Two made-up rows of either truth at a measure of 0, which speaks for neither, keep the curve
    finite where the measure separates the classes, where a class is missing and without rows.
    """
    center = float(np.mean(measure)) if len(measure) else 0.0
    scale = float(np.std(measure)) or 1.0 if len(measure) else 1.0
    x = np.concatenate([(measure - center) / scale, [-center / scale] * 2])
    y = np.concatenate([truth, [0.0, 1.0]])
    w = np.concatenate([np.ones(len(measure)) if weight is None else weight, [0.5, 0.5]])
    design = np.stack([np.ones(len(x)), x], 1)
    curve = np.zeros(2)
    for _ in range(rounds):
        p = probability(curve[0] + curve[1] * x)
        slope = design.T @ (w * (y - p)) - 0.01 * curve
        bend = (design * (w * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(curve[0] - curve[1] * center / scale), float(curve[1] / scale)


def probability(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -40, 40)))
