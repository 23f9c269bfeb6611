"""Hyperparameter search for the classifier using the tree-structured Parzen estimator (TPE).

See Bergstra et al., "Algorithms for Hyper-Parameter Optimization", 2011. Settings are represented as
points in the unit square: depth on one axis, and the logarithm of the learning rate on the other.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from purser.operators.boosting import TreeSettings

_GOOD_TRIAL_FRACTION = 0.3
_BANDWIDTH = 0.2
_N_CANDIDATES = 64


@dataclass(frozen=True)
class SearchSpace:
    depths: tuple[int, int] = (2, 7)
    learning_rates: tuple[float, float] = (0.08, 0.6)
    max_trees: int = 25

    def settings_at(self, point: Sequence[float]) -> TreeSettings:
        (min_depth, max_depth), (min_rate, max_rate) = self.depths, self.learning_rates
        depth = round(min_depth + point[0] * (max_depth - min_depth))
        return TreeSettings(
            self.max_trees,
            depth,
            round(float(min_rate * (max_rate / min_rate) ** point[1]), 3),
        )

    def point_of(self, settings: TreeSettings) -> tuple[float, float]:
        (min_depth, max_depth), (min_rate, max_rate) = self.depths, self.learning_rates
        scaled_depth = (settings.max_depth - min_depth) / max(max_depth - min_depth, 1)
        return scaled_depth, math.log(settings.learning_rate / min_rate) / (
            math.log(max_rate / min_rate) or 1
        )


def propose_trials(
    space: SearchSpace,
    losses: Mapping[TreeSettings, float],
    n_trials: int,
    rng: np.random.Generator,
) -> list[TreeSettings]:
    """Propose up to ``n_trials`` untried settings, by Latin hypercube sampling at first and TPE once losses exist."""
    if not losses:
        strata = np.column_stack([rng.permutation(n_trials), rng.permutation(n_trials)])
        return list(dict.fromkeys(map(space.settings_at, (strata + 0.5) / n_trials)))

    ranked_points = np.array(
        [space.point_of(settings) for settings in sorted(losses, key=losses.get)]
    )
    n_good = math.ceil(_GOOD_TRIAL_FRACTION * len(ranked_points))
    good_points = ranked_points[:n_good]
    bad_points = ranked_points[n_good:]
    proposals: list[TreeSettings] = []
    for _ in range(n_trials):
        candidates = np.clip(
            rng.normal(
                good_points[rng.integers(n_good, size=_N_CANDIDATES)], _BANDWIDTH
            ),
            0,
            1,
        )
        ranked_candidates = candidates[
            np.argsort(
                _kernel_density(candidates, bad_points)
                / _kernel_density(candidates, good_points)
            )
        ]
        untried = (
            settings
            for settings in map(space.settings_at, ranked_candidates)
            if settings not in (*losses, *proposals)
        )
        if proposal := next(untried, None):
            proposals.append(proposal)
            # Treat pending proposals as bad trials (constant liar) so that a batch does not cluster in one region.
            bad_points = np.vstack([bad_points, space.point_of(proposal)])
    return proposals


def _kernel_density(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Evaluate a mixture of the uniform prior and one Gaussian per centre at each point."""
    squared_distances = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    kernels = np.exp(-squared_distances / (2 * _BANDWIDTH**2)) / (
        2 * math.pi * _BANDWIDTH**2
    )
    return (1 + kernels.sum(axis=1)) / (1 + len(centres))
