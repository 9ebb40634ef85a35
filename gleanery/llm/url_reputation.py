"""Allow or block URLs using explicit rules, falling back to host reputation.

A host's reputation is the rate at which its pages are bad. Most hosts have few or no labelled
pages, so the rate is shrunk using hierarchical beta-binomial priors: host towards registered
domain, domain towards public suffix, and suffix towards the whole crawl. The prior strength at each
level is estimated from the variance between siblings. Priors are leave-one-out (the parent excludes
the child's own pages), so every label counts once. Only Spark built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.execution import store_thin, stored_result
from gleanery.llm.public_suffixes import explode_suffixes, with_domains
from gleanery.llm.rows import ascii_lower, let, unpack_with_results
from gleanery.operators.joins import salted_lookup

# Minimum and maximum prior strength, as an equivalent number of labelled pages.
PRIOR_STRENGTH_BOUNDS = (1.0, 1000.0)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HIERARCHY_LEVELS = ("crawl", "suffix", "domain", "name")
# Prevents rounding from producing a prior mean of exactly 0 or 1.
_MIN_RATE = 1e-9
# Quantile integration grid: cells on each side of the mode, and their width before sinh scaling.
_CELLS, _CELL_WIDTH = 120, 0.05


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased text after the first `://` up to `/`, `?` or `#`, or ''."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to `?` or `#`, or '' if the URL has no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_bound` for each `url`.

    `outcomes` holds labelled pages, with a `url` and a `bad` flag. `rules` has a `host`, a `path`
    and a `verdict` of allow or block. A rule matches its host and all subdomains by path prefix.
    The longest rule takes precedence, and ties resolve to block. If no rule matches, a page is
    blocked when its host's bad rate exceeds `max_bad_rate` with the given posterior `confidence`,
    i.e. when `bad_rate_bound` exceeds it. `suffixes` holds the suffix rules for `with_domains`.

    A URL that is null or has no `://` gets an empty host and path and the crawl-wide reputation.
    Outcomes without a host or label are ignored, and duplicates all count. If there are no
    outcomes, nothing is blocked by reputation.
    """
    parsed_pages = pages.select(
        F.struct("*").alias("row"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    host_features = _host_facts(
        parsed_pages.select("host"), outcomes, rules, confidence, suffixes
    )
    matching_rules = F.filter("rules", lambda rule: F.startswith("path", rule["path"]))
    lower_bound = F.col("bad_rate_bound")
    reputation_verdict = F.when(lower_bound > max_bad_rate, "block").otherwise("allow")
    joined = salted_lookup(parsed_pages, host_features, "host", "inner", ["path"])
    return unpack_with_results(
        joined.withColumn("best", F.array_max(matching_rules)),
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.col("best.rule"),
            "verdict": F.coalesce("best.verdict", reputation_verdict),
            "bad_rate": F.col("bad_rate"),
            "bad_rate_bound": lower_bound,
        },
    )


def compute_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct `host` with its posterior mean `bad_rate` and `bad_rate_bound`.

    The bound is a lower credible bound: the true rate exceeds it with probability `confidence`.
    """
    if not 0 < confidence < 1:
        raise ValueError("the confidence must lie between 0 and 1")
    labels = outcomes.select(
        extract_host("url").alias("host"), F.col("bad").cast("boolean")
    )
    host_counts = store_thin(
        labels.filter("host <> '' AND bad IS NOT NULL")
        .unionByName(hosts.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(
            F.count("bad").alias("n"),
            F.count_if("bad").alias("bad"),
            F.bool_or(F.isnull("bad")).alias("is_asked"),
        )
    )
    host_hierarchy = store_thin(
        with_domains(host_counts, suffixes).withColumn("crawl", F.lit(True))
    )

    level_counts = host_hierarchy.filter("n > 0").withColumn("weight", F.lit(1.0))
    levels = []
    for depth in range(len(_HIERARCHY_LEVELS), 0, -1):
        keys = list(_HIERARCHY_LEVELS[:depth])
        totals = (
            F.sum(F.col("weight") * F.col(name)).alias(name) for name in ("n", "bad")
        )
        level_counts = store_thin(level_counts.groupBy(keys).agg(*totals))
        strength = _estimate_prior_strength(level_counts, keys[:-1])
        # Pages within a child are correlated, so limit its effective sample size in the parent.
        level_counts = level_counts.withColumn(
            "weight", (strength + 1) / (strength + F.col("n"))
        )
        levels.append((keys, level_counts, strength))

    posteriors = host_hierarchy.filter("is_asked").select("host", *_HIERARCHY_LEVELS)
    for keys, level_counts, strength in reversed(levels):
        joined = salted_lookup(posteriors, level_counts, keys, "left", ["host"]).fillna(
            0.0
        )
        prior = (
            _leave_one_out_prior(strength)
            if keys[1:]
            else (F.lit(0.5), F.lit(strength))
        )
        posteriors = _with_posterior(joined, *prior)
    lower_bound = beta_quantile(F.col("alpha"), F.col("beta"), 1 - confidence).alias(
        "bad_rate_bound"
    )
    return store_thin(posteriors).select(
        "host", F.expr("alpha / (alpha + beta) AS bad_rate"), lower_bound
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate a quantile (inverse CDF) of the beta distribution, to within about 0.002.

    The density is integrated in log-odds space, where it is unimodal and has no singularities, on a
    grid whose cells widen towards both tails.
    """
    mode = F.log(alpha / beta)
    scale = F.sqrt(1 / alpha + 1 / beta)

    def log_odds(cell: Column) -> Column:
        return mode + scale * F.sinh(cell * _CELL_WIDTH)

    def log_density(logit: Column) -> Column:
        softplus = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
        return alpha * logit - (alpha + beta) * softplus

    def cell_mass(logit: Column, index: Column) -> Column:
        width = F.cosh((index - _CELLS) * _CELL_WIDTH)
        return F.exp(log_density(logit) - log_density(mode)) * width

    def accumulate_cell(state: Column, mass: Column) -> Column:
        fraction = F.when(state["left"] <= 0, 0.0).when(
            state["left"] < mass, state["left"] / mass
        )
        return _quantile_state(
            state["left"] - mass, state["cell"] + fraction.otherwise(1.0)
        )

    def find_quantile_cell(masses: Column) -> Column:
        target_mass = probability * F.aggregate(
            masses, F.lit(0.0), lambda acc, mass: acc + mass
        )
        return F.aggregate(
            masses, _quantile_state(target_mass, F.lit(-_CELLS - 0.5)), accumulate_cell
        )["cell"]

    centres = F.transform(F.sequence(F.lit(-_CELLS), F.lit(_CELLS)), log_odds)
    return 1 / (
        1 + F.exp(-log_odds(let(F.transform(centres, cell_mass), find_quantile_cell)))
    )


def _quantile_state(remaining_mass: Column, cell: Column) -> Column:
    return F.struct(remaining_mass.alias("left"), cell.alias("cell"))


@stored_result
def _host_facts(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    confidence: float,
    suffixes: DataFrame | None,
) -> DataFrame:
    """Return each distinct host's reputation and the `rules` for it or any parent domain."""
    hosts = store_thin(pages.distinct())
    host_suffix = ascii_lower("host")
    path = F.coalesce("path", F.lit(""))
    rule_text = F.concat(host_suffix, path)
    precedence_struct = F.struct(
        F.length(rule_text).alias("length"),
        "verdict",
        rule_text.alias("rule"),
        path.alias("path"),
    )
    rules = rules.select(host_suffix.alias("ending"), precedence_struct.alias("rule"))
    host_rules = (
        salted_lookup(
            explode_suffixes(hosts, "host", rules), rules, "ending", "inner", ["host"]
        )
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )
    return compute_host_reputation(hosts, outcomes, confidence, suffixes).join(
        host_rules, "host", "left"
    )


def _estimate_prior_strength(
    level_counts: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the prior strength, as an equivalent number of pages, by the method of moments.

    Greater overdispersion between siblings gives a weaker prior. If there are no siblings to
    estimate from, the minimum strength is returned.
    """
    parent_stats = level_counts.groupBy(*parent_keys).agg(
        F.expr("count(*) - 1").alias("freedom"),
        F.expr("sum(bad) / sum(n) * (1 - sum(bad) / sum(n))").alias("noise"),
        F.expr("sum(bad * bad / n) - sum(bad) * sum(bad) / sum(n)").alias("spread"),
        F.expr("sum(n) - sum(n * n) / sum(n)").alias("leverage"),
    )
    excess_variance, max_excess = (
        parent_stats.filter("freedom > 0")
        .selectExpr(
            "sum(spread - freedom * noise)", "sum(noise * (leverage - freedom))"
        )
        .first()
    )
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not max_excess:
        return min_strength
    return (
        min(max(max_excess / excess_variance - 1, min_strength), max_strength)
        if excess_variance > 0
        else max_strength
    )


def _leave_one_out_prior(strength: float) -> tuple[Column, Column]:
    """Return the prior mean and strength from the parent's posterior, excluding the child's pages.

    Uncertainty in the parent's own rate reduces the effective strength below `strength`.
    """
    sample_size = F.expr("alpha + beta - weight * n")
    prior_mean = F.expr("alpha - weight * bad") / sample_size
    prior_strength = F.greatest(
        sample_size * strength / (sample_size + strength + 1),
        F.lit(PRIOR_STRENGTH_BOUNDS[0]),
    )
    return (
        F.least(F.greatest(prior_mean, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE)),
        prior_strength,
    )


def _with_posterior(
    df: DataFrame, prior_mean: Column, prior_strength: Column
) -> DataFrame:
    """Compute the posterior `alpha` and `beta` from a prior and each row's `n` and `bad` counts."""
    posterior = {
        "alpha": prior_strength * prior_mean + F.col("bad"),
        "beta": prior_strength * (1 - prior_mean) + F.expr("greatest(n - bad, 0)"),
    }
    return df.withColumns(posterior).drop("n", "bad", "weight")
