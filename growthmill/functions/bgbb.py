"""The beta-geometric/beta-Bernoulli (BG/BB) model as column expressions.

See Fader, Hardie and Shang, "Customer-Base Analysis in a Discrete-Time Noncontractual Setting",
Marketing Science 29(6), 2010. At the start of each period, a customer churns permanently with a
probability drawn from Beta(gamma, delta). An active customer purchases with a probability drawn
from Beta(alpha, beta).

The expressions read a purchase pattern from the columns ``x`` (frequency: periods with a repeat
purchase), ``tx`` (recency: the last such period) and ``n`` (age: periods since the first purchase).
These are integers, so every ratio of beta functions is a finite product and no gamma function is
needed.
"""

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    log,
    sequence,
    struct,
    transform,
    when,
)

PATTERN_COLUMNS = ("x", "tx", "n")
PARAMETER_NAMES = ("alpha", "beta", "gamma", "delta")

_FRACTION_TOLERANCE = 1e-15


@dataclass(frozen=True)
class Params:
    """The four parameters of the BG/BB model."""

    alpha: float
    beta: float
    gamma: float
    delta: float

    def __post_init__(self):
        if not all(0 < value < math.inf for value in astuple(self)):
            raise ValueError(f"all parameters must be positive and finite: {self}")


def _fold_range(
    start: Column,
    stop: Column,
    initial: Column,
    merge: Callable[[Column, Column], Column],
) -> Column:
    """Fold over ``range(start, stop)``, guarding empty ranges, where ``sequence`` counts down."""
    folded = aggregate(sequence(start, stop - 1), initial, merge)
    return when(start < stop, folded).otherwise(initial)


class Model:
    """BG/BB expressions using fixed ``params``, or per-row parameter columns if omitted."""

    def __init__(self, params: Params | None = None):
        self.alpha, self.beta, self.gamma, self.delta = (
            col(name) if params is None else lit(float(getattr(params, name)))
            for name in PARAMETER_NAMES
        )
        self.x, self.tx, self.n = map(col, PATTERN_COLUMNS)

    def _stays(self, age: Column) -> Column:
        """Return the probability of surviving one more period after surviving ``age`` periods."""
        return (self.delta + age) / (self.gamma + self.delta + age)

    def _outcome(self, age: Column) -> Column:
        """Return the probability of the outcome after ``age`` periods, ordering purchases first."""
        weight = when(age < self.x, self.alpha + age).otherwise(
            self.beta + (age - self.x)
        )
        return weight / (self.alpha + self.beta + age)

    def _silence(self, combine: Callable[[Column, Column], Column]) -> Column:
        """Combine the likelihoods of no purchase since ``tx`` for the active and churned cases."""

        def advance_period(state: Column, age: Column) -> Column:
            p_churn = self.gamma / (self.gamma + self.delta + age)
            return struct(
                (state.stayed * self._stays(age) * self._outcome(age)).alias("stayed"),
                (state.left + state.stayed * p_churn).alias("left"),
            )

        initial_state = struct(lit(1.0).alias("stayed"), lit(0.0).alias("left"))
        final_state = _fold_range(self.tx, self.n, initial_state, advance_period)
        return transform(
            array(final_state), lambda state: combine(state.stayed, state.left)
        )[0]

    def log_likelihood(self) -> Column:
        """Return the log-likelihood of a customer's history, finite for any history length."""
        log_likelihood_to_tx = _fold_range(
            lit(0),
            self.tx,
            lit(0.0),
            lambda acc, age: acc + log(self._stays(age) * self._outcome(age)),
        )
        return log_likelihood_to_tx + self._silence(
            lambda active, churned: log(active + churned)
        )

    def p_alive(self) -> Column:
        """Return the probability that the customer is still active in period ``n``."""
        return self._silence(lambda active, churned: active / (active + churned))

    def _purchase_rate(self) -> Column:
        """Return P(alive) times the per-period purchase probability while active."""
        return (
            self.p_alive() * (self.alpha + self.x) / (self.alpha + self.beta + self.n)
        )

    def expected_transactions(self, horizon: Column) -> Column:
        """Return the expected number of periods with a purchase in the next ``horizon`` periods."""
        last_age = self.n + horizon - 1
        expected_active_periods = _fold_range(
            lit(0),
            horizon,
            lit(0.0),
            lambda acc, offset: self._stays(last_age - offset) * (1.0 + acc),
        )
        return self._purchase_rate() * expected_active_periods

    def discounted_transactions(self, rate: float, age: Column | None = None) -> Column:
        """Return discounted expected residual transactions (DERT) at a per-period ``rate``.

        If given, ``age`` overrides the customer's ``n`` for all periods except the next one.
        """
        require_positive_rate(rate)
        lifetime = self._discounted_lifetime((self.n if age is None else age) + 1, rate)
        return self._purchase_rate() * self._stays(self.n) * lifetime / (1 + rate)

    def _discounted_lifetime(self, age: Column, rate: float) -> Column:
        """Return the discounted expected residual lifetime at ``age``, including that period.

        This is the hypergeometric function 2F1(1, b; c; z), evaluated with Gauss's continued
        fraction. Each level reduces the error by a factor set by the discount rate, regardless of
        the model parameters.
        """
        b = self.delta + age
        c = self.gamma + self.delta + age
        z = 1 / (1 + rate)
        convergence_factor = (math.sqrt(1 + rate) + math.sqrt(rate)) ** 4
        depth = 1 + math.ceil(
            math.log((1 + 1 / rate) / _FRACTION_TOLERANCE, convergence_factor)
        )

        def evaluate_level(tail: Column, m: Column) -> Column:
            odd_coeff = (b + m) * (c + m - 1) / ((c + 2 * m - 1) * (c + 2 * m))
            even_coeff = (m + 1) * (self.gamma + m) / ((c + 2 * m) * (c + 2 * m + 1))
            return 1 - z * odd_coeff / (1 - z * even_coeff / tail)

        return 1 / aggregate(sequence(lit(depth), lit(0)), lit(1.0), evaluate_level)


def require_positive_rate(rate: float) -> None:
    """Require a positive, finite discount rate. Without discounting, lifetime value can diverge."""
    if not 0 < rate < math.inf:
        raise ValueError(f"the discount rate must be positive, not {rate}")
