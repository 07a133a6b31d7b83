"""Hyperparameter tuning by cross-validation.

Per-fold moments can be merged, so holding out a fold and scoring on it needs no additional pass over the data.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from statistics import fmean
from typing import NamedTuple

import numpy as np

from rainfare.models.linear import root_mean_squared_error
from rainfare.models.moments import Moments

NUM_FOLDS = 5

FitFunction = Callable[..., np.ndarray]
ParamGrid = Mapping[str, Sequence[float]]


class Trial(NamedTuple):
    """A hyperparameter combination and its cross-validated RMSE, which is ``None`` if there were too few folds."""

    settings: dict[str, float]
    cv_rmse: float | None


@dataclass(frozen=True, eq=False)
class FittedModel:
    """A trained model's hyperparameters and standardized coefficient path, which ends with the final coefficients."""

    path: np.ndarray
    settings: Mapping[str, float] = field(default_factory=dict)

    @property
    def coefficients(self) -> np.ndarray:
        return self.path[-1]


def select_best_fit(runs: Sequence[FittedModel], train: Moments) -> FittedModel:
    """Return the run with the lowest final training RMSE. Ties go to the first run."""
    return min(
        runs,
        key=lambda run: np.nan_to_num(
            root_mean_squared_error(train, run.coefficients), nan=np.inf
        ),
    )


def expand_param_grid(grid: ParamGrid) -> list[dict[str, float]]:
    """Return every combination of the grid's values, with the last parameter varying fastest."""
    return [dict(zip(grid, values)) for values in product(*grid.values())]


def cross_validate(
    fit_fn: FitFunction, folds: Sequence[Moments], **settings: float
) -> float | None:
    """Return the mean RMSE over held-out folds, fitting on the rest each time; ``None`` with fewer than two folds."""
    if len(folds) < 2:
        return None
    errors = []
    for held_out in folds:
        train = Moments.pooled(fold for fold in folds if fold is not held_out)
        errors.append(root_mean_squared_error(held_out, fit_fn(train, **settings)))
    return fmean(errors)


def grid_search(
    fit_fn: FitFunction, folds: Sequence[Moments], grid: ParamGrid
) -> list[Trial]:
    """Cross-validate every combination in the grid, whose keys are keyword arguments of ``fit_fn``."""
    return [
        Trial(settings, cross_validate(fit_fn, folds, **settings))
        for settings in expand_param_grid(grid)
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the trial with the lowest RMSE, or ``None`` if none has a finite RMSE. Ties go to the first trial."""
    valid_trials = [
        trial
        for trial in trials
        if trial.cv_rmse is not None and np.isfinite(trial.cv_rmse)
    ]
    return min(valid_trials, key=lambda trial: trial.cv_rmse, default=None)
