"""Maximum likelihood estimates and standard errors for one table of pattern counts, in one task.

The optimizer evaluates the objective thousands of times. Launching a Spark job per evaluation would
cost far more than the computation itself, which scales only with the number of periods.
"""

import numpy as np

LOWER_BOUND, UPPER_BOUND = 0.001, 1000.0

_MAX_STEPS = 500
_RELATIVE_TOLERANCE = 1e-13
_DAMPING_FACTORS = np.geomspace(1e-12, 1e2, 15)


class Objective:
    """Negative log-likelihood of pattern counts as a function of the four BG/BB parameters."""

    def __init__(
        self, x: np.ndarray, tx: np.ndarray, n: np.ndarray, counts: np.ndarray
    ):
        order = np.lexsort((x, tx, n))
        self.x = x[order]
        self.tx = tx[order]
        self.n = n[order]
        self.counts = counts[order]

    def __call__(self, params: np.ndarray):
        alpha, beta, gamma, delta = params
        x, tx, n = self.x, self.tx, self.n
        age = np.arange(n.max() + 1)
        p_retain = (delta + age) / (gamma + delta + age)
        log_purchase, log_no_purchase, log_survival = (
            np.cumsum(np.log(np.r_[1, factors]))
            for factors in (alpha + age, beta + age, p_retain / (alpha + beta + age))
        )
        # p_churn[j, x]: the probability of churning after age j without another purchase.
        p_churn = np.zeros((len(age) + 1, len(age)), dtype=p_retain.dtype)
        for j in reversed(age):
            p_no_purchase = (beta + np.maximum(j - age, 0)) / (alpha + beta + j)
            p_churn[j] = 1 - p_retain[j] + p_retain[j] * p_no_purchase * p_churn[j + 1]
        log_lik_tx = log_purchase[x] + log_no_purchase[tx - x] + log_survival[tx]
        log_lik_n = log_purchase[x] + log_no_purchase[n - x] + log_survival[n]
        p_no_purchase_after_tx = p_churn[tx, x] + np.exp(log_lik_n - log_lik_tx) * (
            1 - p_churn[n, x]
        )
        return -np.sum(self.counts * (log_lik_tx + np.log(p_no_purchase_after_tx)))

    def gradient(self, params: np.ndarray) -> np.ndarray:
        """Compute the gradient to machine precision using complex-step differentiation."""
        return np.array(
            [self(params + 1e-30j * unit).imag * 1e30 for unit in np.eye(4)]
        )

    def relative_hessian(self, params: np.ndarray) -> np.ndarray:
        """Compute the Hessian, scaling each entry by its two parameters to improve conditioning."""
        step = 1e-5
        gradient_diffs = [
            self.gradient(params * (1 + step * unit))
            - self.gradient(params * (1 - step * unit))
            for unit in np.eye(4)
        ]
        hessian = np.array(gradient_diffs) * params / (2 * step)
        return (hessian + hessian.T) / 2


def minimise(
    objective: Objective, initial_params: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Minimise the objective within the bounds; return the parameters and a convergence flag.

    Takes Newton steps in log-parameter space, trying a range of damping factors on each
    iteration. A parameter is held fixed while its bound constraint is active.
    """
    params = initial_params
    loss = objective(initial_params)
    for _ in range(_MAX_STEPS):
        gradient = objective.gradient(params) * params
        free_mask = np.where(gradient > 0, params > LOWER_BOUND, params < UPPER_BOUND)
        hessian = objective.relative_hessian(params) + np.diag(gradient)
        eigenvalues, eigenvectors = np.linalg.eigh(
            hessian * np.outer(free_mask, free_mask)
        )
        damped_eigenvalues = (
            np.abs(eigenvalues) + _DAMPING_FACTORS[:, None] * objective.counts.sum()
        )
        steps = (
            -(((gradient * free_mask) @ eigenvectors) / damped_eigenvalues)
            @ eigenvectors.T
            * free_mask
        )
        steps /= np.maximum(np.abs(steps).max(axis=1, keepdims=True), 1)
        candidates = np.clip(params * np.exp(steps), LOWER_BOUND, UPPER_BOUND)
        losses = [objective(candidate) for candidate in candidates]
        improvement = loss - min(losses)
        if improvement > 0:
            params = candidates[np.argmin(losses)]
            loss = min(losses)
        if improvement <= _RELATIVE_TOLERANCE * abs(loss):
            return params, True
    return params, False


def standard_errors(objective: Objective, params: np.ndarray) -> list[float | None]:
    """Return inverse-Hessian standard errors, all None unless it is clearly positive definite."""
    hessian = objective.relative_hessian(params)
    eigenvalues = np.linalg.eigvalsh(hessian)
    if eigenvalues[0] <= 1e-10 * max(eigenvalues[-1], 1):
        return [None] * 4
    return list(np.sqrt(np.diag(np.linalg.inv(hessian))) * params)
