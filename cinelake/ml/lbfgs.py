"""L-BFGS with MLlib's step size selection, over vectors that stay on the executors."""

import math
from collections.abc import Callable
from typing import NamedTuple

from cinelake.ml.vectors import Vector

HISTORY_SIZE = 10
MAX_LINE_SEARCH_STEPS = 10
# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
DECREASE, CURVATURE = 1e-4, 0.9
GRADIENT_TOLERANCE = 1e-8

Objective = Callable[[Vector], tuple[float, Vector]]


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: Vector


def minimize(
    objective: Objective, point: Vector, max_iter: int
) -> tuple[Vector, list[float]]:
    """Minimize ``objective`` from ``point``; return the final point and the loss per iteration.

    ``objective`` returns the loss and gradient at a point. Stops early only on convergence.
    """
    loss, gradient = objective(point)
    history, losses = [], []
    while len(losses) < max_iter and gradient @ gradient > GRADIENT_TOLERANCE**2:
        direction = _descent_direction(gradient, history)
        initial = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
        step = 1.0 if losses else 1 / math.sqrt(direction @ direction)
        if accepted := _line_search(objective, point, direction, initial, step):
            update = direction * accepted.step
            history = [(update, accepted.gradient - gradient), *history][:HISTORY_SIZE]
            point = point + update
            loss = accepted.loss
            gradient = accepted.gradient
            losses.append(loss)
        elif history:
            history = []
        else:
            break
    return point, losses


def _descent_direction(
    gradient: Vector, history: list[tuple[Vector, Vector]]
) -> Vector:
    """Compute the search direction with the L-BFGS two-loop recursion.

    ``history`` holds ``(s, y)`` pairs of parameter update and gradient difference, newest first.
    """
    # Near the minimum, rounding error can make a pair violate the curvature condition.
    history = [(s, y) for s, y in history if s @ y > 0 and y @ y > 0]
    direction, alphas = gradient * -1.0, []
    for s, y in history:
        alphas.append(s @ direction / (s @ y))
        direction -= y * alphas[-1]
    if history:
        s, y = history[0]
        direction *= s @ y / (y @ y)
    for s, y in reversed(history):
        direction += s * (alphas.pop() - y @ direction / (s @ y))
    return direction


def _line_search(
    objective: Objective,
    point: Vector,
    direction: Vector,
    initial: _LineSearchPoint,
    step: float,
) -> _LineSearchPoint | None:
    """Run a bracket-and-zoom strong Wolfe line search; return None if no step is accepted."""

    def evaluate(step: float) -> _LineSearchPoint:
        loss, gradient = objective(point + direction * step)
        return _LineSearchPoint(step, loss, gradient @ direction, gradient)

    def has_sufficient_decrease(
        candidate: _LineSearchPoint, best: _LineSearchPoint
    ) -> bool:
        armijo_bound = initial.loss + DECREASE * candidate.step * initial.slope
        return candidate.loss <= armijo_bound and candidate.loss < best.loss

    if initial.slope >= 0:
        return None
    best, bracket_end, attempts = initial, None, 0
    while attempts < MAX_LINE_SEARCH_STEPS:
        candidate, was_bracketed = evaluate(step), bracket_end is not None
        if not has_sufficient_decrease(candidate, best):
            bracket_end = candidate
        elif abs(candidate.slope) <= CURVATURE * abs(initial.slope):
            return candidate
        else:
            if candidate.slope * (candidate.step - best.step) >= 0:
                bracket_end = best
            best = candidate
        attempts = 0 if bracket_end and not was_bracketed else attempts + 1
        step = _cubic_interpolate(best, bracket_end) if bracket_end else step * 1.5
    return None


def _cubic_interpolate(a: _LineSearchPoint, b: _LineSearchPoint) -> float:
    """Return the step that minimizes the cubic interpolant, clamped away from both endpoints."""
    left, right = sorted([a, b], key=lambda point: point.step)
    width = right.step - left.step
    try:
        d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
        d2 = math.sqrt(d1 * d1 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    except (ValueError, ZeroDivisionError):
        fraction = 0.5
    return right.step - width * min(max(fraction, 0.1), 0.9)
