"""Pure-Python reference for the host reputation model. Assumes single-label public suffixes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from math import exp, lgamma, log


def beta_cdf(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function using its power series."""
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_cdf(1 - x, b, a)
    total = term = 1.0
    n = 0
    while term > 1e-12 * total:
        term *= (a + b + n) / (a + 1 + n) * x
        total, n = total + term, n + 1
    return (
        exp(a * log(x) + b * log(1 - x) + lgamma(a + b) - lgamma(a + 1) - lgamma(b))
        * total
    )


def quantile(a: float, b: float, probability: float) -> float:
    low, high = 0.0, 1.0
    while high - low > 1e-5:
        middle = (low + high) / 2
        is_below_target = beta_cdf(middle, a, b) < probability
        low, high = (middle, high) if is_below_target else (low, middle)
    return low


def estimate_prior_strength(sibling_groups: Iterable[list[tuple]]) -> float:
    excess_variance = max_excess_variance = 0.0
    for group in (group for group in sibling_groups if len(group) > 1):
        n_pages = sum(n for n, _ in group)
        rate = sum(n_bad for _, n_bad in group) / n_pages
        variance, dof = rate * (1 - rate), len(group) - 1
        excess_variance += (
            sum(n * (n_bad / n - rate) ** 2 for n, n_bad in group) - dof * variance
        )
        max_excess_variance += variance * (
            n_pages - sum(n * n for n, _ in group) / n_pages - dof
        )
    if not max_excess_variance:
        return 1.0
    return (
        min(max(max_excess_variance / excess_variance - 1, 1.0), 1000.0)
        if excess_variance > 0
        else 1000.0
    )


def compute_reputations(
    hosts: Iterable[str], labels: Iterable[tuple]
) -> dict[str, tuple]:
    """Return each host's posterior mean bad rate and 5% quantile, given (host, is_bad) page labels."""

    def get_hierarchy(host: str) -> tuple:
        return host.split(".")[-1], ".".join(host.split(".")[-2:]), host

    page_counts = defaultdict(float)
    bad_counts = defaultdict(float)
    strengths = {}
    for host, is_bad in labels:
        page_counts[get_hierarchy(host)] += 1
        bad_counts[get_hierarchy(host)] += is_bad
    child_counts = defaultdict(dict)
    for depth in (3, 2, 1):
        sibling_groups = defaultdict(list)
        nodes = [node for node in page_counts if len(node) == depth]
        for node in nodes:
            sibling_groups[node[:-1]].append((page_counts[node], bad_counts[node]))
        strength = strengths[depth] = estimate_prior_strength(sibling_groups.values())
        for node in nodes:
            weight = (strength + 1) / (strength + page_counts[node])
            child_counts[node[:-1]][node] = (
                weight * page_counts[node],
                weight * bad_counts[node],
            )
            page_counts[node[:-1]] += weight * page_counts[node]
            bad_counts[node[:-1]] += weight * bad_counts[node]

    results = {}
    for host in hosts:
        rate, prior_weight = 0.5, 1.0
        for node in (get_hierarchy(host)[:depth] for depth in (1, 2, 3)):
            siblings = [
                counts
                for other, counts in child_counts[node[:-1]].items()
                if other != node
            ]
            evidence = prior_weight + sum(n for n, _ in siblings)
            strength = strengths[len(node)]
            rate = (
                prior_weight * rate + sum(n_bad for _, n_bad in siblings)
            ) / evidence
            prior_weight = max(1.0, evidence * strength / (evidence + strength + 1))
        a = prior_weight * rate + bad_counts[node]
        b = prior_weight + page_counts[node] - a
        results[host] = a / (a + b), quantile(a, b, 0.05)
    return results
