"""Newton's method for logistic regression, using aggregates that Spark computes over the data."""

import numpy as np

# With separable labels the coefficients have no finite optimum, so an unpenalised fit stops once
# the loss is below this fraction of the null model's. Under 0.1% of rows are then misclassified.
SEPARATION_THRESHOLD = 1e-3

_NOISE_FLOOR = 1e-12
_STALL_TOLERANCE = 1e-6
_TOLERANCE = 1e-8

# A fit takes a few passes, or a few dozen with extreme outliers. More indicates bad aggregates.
_MAX_PASSES = 500


class NotConvergedError(RuntimeError):
    """Raised when Newton's method fails to converge, so no model can be returned."""


class NewtonSolver:
    """Solver state for one fit. Vectors hold the intercept first, then one entry per feature.

    The caller evaluates the mean log loss at ``trial``, with its gradient and Hessian for the
    features minus ``centre``, and passes them to ``update`` until ``done``. ``point`` holds the
    fitted coefficients. ``positive_rate`` is the weighted fraction of label 1, and ``ridge`` is the
    L2 penalty on each coefficient.
    """

    def __init__(self, positive_rate: float, ridge: np.ndarray):
        self.centre = np.zeros(len(ridge))
        self.point = self.trial = np.r_[
            np.log(positive_rate / (1 - positive_rate)), self.centre
        ]
        self.loss = -positive_rate * np.log(positive_rate) - (
            1 - positive_rate
        ) * np.log1p(-positive_rate)
        self.done = False
        self.passes = 0
        self._share = positive_rate
        self._gain = np.inf
        self._objective = self._constant_loss = self.loss
        self._ridge = np.r_[0.0, ridge]

    def update(
        self,
        loss: float,
        gradient: np.ndarray,
        hessian: np.ndarray,
        recentre: bool = False,
    ) -> None:
        """Accept the trial point and propose a Newton step, or halve the step if it is worse."""
        self.passes += 1
        if self.passes > _MAX_PASSES:
            raise NotConvergedError(
                f"the fit has not converged after {_MAX_PASSES} passes"
            )
        objective = loss + self._ridge @ self.trial**2 / 2
        if not objective <= self._objective + _NOISE_FLOOR:
            self.trial = (self.point + self.trial) / 2
            return
        self.point, self.loss, self._objective = self.trial, loss, objective
        if (
            self.passes > 1
            and not self._ridge.any()
            and loss < SEPARATION_THRESHOLD * self._constant_loss
        ):
            self.done = True
            return

        penalised_gradient = gradient + self._ridge * self.point
        step = _solve_least_squares(hessian + np.diag(self._ridge), -penalised_gradient)
        self.trial = self.point + np.r_[step[0] - step[1:] @ self.centre, step[1:]]
        # Near the optimum the predicted gain drops sharply with each step. A small gain that
        # shrinks slowly means that an extreme outlier is still limiting the step size.
        gain = -penalised_gradient @ step / 2
        previous_gain = self._gain
        self._gain = gain
        if gain < (
            _TOLERANCE if gain < previous_gain / 10 else _TOLERANCE * _STALL_TOLERANCE
        ):
            self.point, self.done = self.trial, True
            self.loss += gradient @ step + step @ np.nan_to_num(hessian) @ step / 2
        elif recentre and hessian[0, 0] > 0:
            # Centre on the rows with uncertain predictions to keep the Hessian well conditioned.
            self.centre = self.centre + hessian[0, 1:] / hessian[0, 0]


def _solve_least_squares(hessian: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve for the step by least squares, so constant or collinear features cannot diverge."""
    diagonal = np.diag(hessian)
    active = (diagonal > 0) & np.isfinite(diagonal)
    scale = np.sqrt(diagonal[active])
    scaled = hessian[np.ix_(active, active)] / scale / scale[:, None]
    step = np.zeros(len(rhs))
    step[active] = (
        np.linalg.lstsq(scaled, rhs[active] / scale, rcond=_NOISE_FLOOR)[0] / scale
    )
    return step
