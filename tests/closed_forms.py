"""Reference BG/BB model, computed term by term with beta functions as in the paper."""

from math import exp, lgamma, log, log1p


def _log_beta(a, b):
    return lgamma(a) + lgamma(b) - lgamma(a + b)


def _log_term(params, x, periods, churned):
    alpha, beta, gamma, delta = params
    purchase_term = _log_beta(alpha + x, beta + periods - x) - _log_beta(alpha, beta)
    return (
        purchase_term
        + _log_beta(gamma + churned, delta + periods)
        - _log_beta(gamma, delta)
    )


def log_likelihood(params, x, tx, n):
    terms = [
        _log_term(params, x, n, 0),
        *(_log_term(params, x, j, 1) for j in range(tx, n)),
    ]
    max_term = max(terms)
    return max_term + log(sum(exp(term - max_term) for term in terms))


def negative_log_likelihood(params, pattern_counts):
    return -sum(
        count * log_likelihood(params, x, tx, n) for x, tx, n, count in pattern_counts
    )


def expected_transactions(params, x, tx, n, horizon=5, discount_rate=0.0):
    alpha, beta, gamma, delta = params
    p_alive = exp(_log_term(params, x, n, 0) - log_likelihood(params, x, tx, n))
    discounted_lifetime = sum(
        exp(
            _log_beta(gamma, delta + n + k)
            - _log_beta(gamma, delta + n)
            - k * log1p(discount_rate)
        )
        for k in range(1, horizon + 1)
    )
    return p_alive * (alpha + x) / (alpha + beta + n) * discounted_lifetime
