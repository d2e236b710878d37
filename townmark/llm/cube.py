"""The cube method of balanced sampling (Deville and Tillé, 2004) for one block of documents.

The inclusion probabilities are a point in the unit cube. The *flight phase* takes a random walk
through the null space of two constraints, the expected token and document counts, until nearly
all coordinates are 0 or 1. Each step has mean zero, which preserves every document's inclusion
probability. The *landing phase* then rounds the remaining coordinates.
"""

import numpy as np

# Maximum number of documents the flight phase leaves undecided, used to balance large documents.
RESERVE = 64

# The landing phase scores all roundings of this many documents, with this relative token tolerance.
LANDING_SIZE = 10
LANDING_TOLERANCE = 0.0005

# A document is an outlier if steps that preserve both totals move its probability less than this.
_MIN_REACH = 0.25
_EPSILON = 1e-9


def _undecided_indices(probabilities: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probabilities > 0) & (probabilities < 1))


def _max_step(probabilities: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step that keeps each point (along the last axis) inside the unit cube."""
    slack = np.where(direction > 0, 1 - probabilities, probabilities)
    steps = np.divide(
        slack, abs(direction), out=np.full(slack.shape, np.inf), where=direction != 0
    )
    return steps.min(axis=-1, keepdims=True)


def _snap_to_bounds(probabilities: np.ndarray) -> np.ndarray:
    nearest = np.clip(np.round(probabilities), 0, 1)
    return np.where(abs(probabilities - nearest) < _EPSILON, nearest, probabilities)


def _random_step(
    probabilities: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Take a zero-mean random step along or against ``direction`` to a face of the cube."""
    forward_step = _max_step(probabilities, direction)
    backward_step = _max_step(probabilities, -direction)
    is_forward = (
        rng.random(forward_step.shape) * (forward_step + backward_step) < backward_step
    )
    return _snap_to_bounds(
        probabilities + np.where(is_forward, forward_step, -backward_step) * direction
    )


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve all but at most ``RESERVE`` probabilities to 0 or 1, preserving both totals exactly.

    For any three documents, the cross product of their sizes and their counts lies in the null
    space. Disjoint triples are updated together, and each resolves at least one document.
    """
    probabilities = _snap_to_bounds(probabilities)
    while len(undecided := _undecided_indices(probabilities)) > RESERVE:
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        probabilities[triples] = _random_step(probabilities[triples], direction, rng)
    return probabilities


def _direction_for_first(
    probabilities: np.ndarray, sizes: np.ndarray
) -> np.ndarray | None:
    """Find the null-space direction that raises the first probability and changes the rest least.

    Returns None if the first document is a size outlier.
    """
    constraints = np.stack([sizes / sizes[0], np.ones(len(sizes))])
    weighted = constraints[:, 1:] * (probabilities * (1 - probabilities))[1:]
    multipliers = np.linalg.lstsq(
        weighted @ constraints[:, 1:].T, constraints[:, 0], rcond=None
    )[0]
    direction = np.concatenate([[1.0], -multipliers @ weighted])
    step_range = _max_step(probabilities, direction) + _max_step(
        probabilities, -direction
    )
    return (
        direction
        if abs(constraints @ direction).max() < _EPSILON and step_range >= _MIN_REACH
        else None
    )


def _resolve_outlier(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the outlier at index 0 and rescale the rest to preserve the expected token total.

    The outlier is sampled with its inclusion probability, unless the other documents can
    compensate for only one outcome.
    """
    total = probabilities @ sizes
    others = probabilities[1:]
    capacity = sizes[1:].sum()
    shortfall = max(total - capacity, 0)
    overshoot = max(sizes[0] - total, 0)
    selected = (
        rng.random() < probabilities[0]
        if shortfall == overshoot
        else shortfall > overshoot
    )
    target_tokens = np.clip(total - selected * sizes[0], 0, capacity)
    current_tokens = others @ sizes[1:]
    if target_tokens < current_tokens:
        others = others * target_tokens / current_tokens
    else:
        others = 1 - (1 - others) * (capacity - target_tokens) / (
            capacity - current_tokens
        )
    return _snap_to_bounds(np.concatenate([[selected], others]))


def _round_remaining(
    probabilities: np.ndarray,
    sizes: np.ndarray,
    tolerance: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a 0/1 rounding, weighted by its likelihood under independent draws and its balance.

    The weight drops by a factor of e per ``tolerance`` tokens of error and per document of error.
    """
    roundings = (np.arange(1 << len(sizes))[:, None] >> np.arange(len(sizes))) & 1
    log_probs = np.log(np.where(roundings, probabilities, 1 - probabilities)).sum(
        axis=1
    )
    errors = roundings - probabilities
    imbalance = abs(errors @ sizes) / tolerance + abs(errors.sum(axis=1))
    return roundings[(log_probs - imbalance + rng.gumbel(size=len(roundings))).argmax()]


def run_landing_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the documents left undecided by ``run_flight_phase``.

    Continues the random walk, largest document first, then rounds the last few together.
    """
    probabilities = probabilities.copy()
    while len(undecided := _undecided_indices(probabilities)) > LANDING_SIZE:
        size_order = undecided[np.argsort(-sizes[undecided], kind="stable")]
        sorted_probs = probabilities[size_order]
        sorted_sizes = sizes[size_order]
        direction = _direction_for_first(sorted_probs, sorted_sizes)
        if direction is None:
            probabilities[size_order] = _resolve_outlier(
                sorted_probs, sorted_sizes, rng
            )
        else:
            probabilities[size_order] = _random_step(sorted_probs, direction, rng)
    if len(undecided):
        tolerance = LANDING_TOLERANCE * (probabilities @ sizes)
        rounded = _round_remaining(
            probabilities[undecided], sizes[undecided], tolerance, rng
        )
        probabilities[undecided] = rounded
    return probabilities
