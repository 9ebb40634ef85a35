"""Extract a host's public suffix and registered domain using rules in Public Suffix List format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.rows import ascii_lower
from gleanery.operators.joins import salted_lookup

# Common two-label public suffixes, used as the default when no suffix list is provided.
COMPOUND_SUFFIXES = tuple(
    "ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn"
    " com.mx com.tr edu.au github.io gov.uk org.uk".split()
)


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one `rule` per line from a text file, skipping blank lines and `//` comments."""
    rules = spark.read.text(path).select(
        F.regexp_extract("value", r"^\S*", 0).alias("rule")
    )
    return rules.filter((F.col("rule") != "") & ~F.col("rule").startswith("//"))


def with_domains(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Add each host's `name` (without user info or port), public `suffix` and registered `domain`.

    `hosts` must be materialized and unique on `host`. Each `rule` in `suffixes` is a suffix like
    `co.uk`, a wildcard like `*.ck`, or an exception like `!www.ck`. Exceptions take precedence,
    then the longest rule; if no rule matches, the suffix is the last label. A name that is itself a
    suffix is its own domain. An IP address is also its own domain, and has an empty suffix.
    """
    if suffixes is None:
        suffixes = hosts.sparkSession.tvf.explode(F.lit(list(COMPOUND_SUFFIXES))).toDF(
            "rule"
        )
    rule, name = ascii_lower("rule"), F.col("name")
    rules = suffixes.select(
        F.regexp_replace(rule, r"^(?:!|\*\.)", "").alias("ending"),
        (rule.startswith("*.").cast("int") - rule.startswith("!").cast("int")).alias(
            "more_labels"
        ),
    )
    hostname = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(?::[0-9]*)?$", ""
    )
    named_hosts = hosts.withColumn("name", hostname)
    precedence = F.struct(
        F.col("more_labels") < 0, F.expr("depth + more_labels AS n_labels")
    )
    suffix_lengths = (
        salted_lookup(
            explode_suffixes(named_hosts, "name", rules),
            rules,
            "ending",
            "inner",
            ["host"],
        )
        .groupBy("host")
        .agg(F.max(precedence)["n_labels"].alias("n_labels"))
    )
    is_ip_address = name.rlike(r"^(?:[0-9.]+|\[.*\])$")
    suffix, domain = (
        F.expr(f"substring_index(name, '.', -n_labels - {extra})") for extra in (0, 1)
    )
    domain_columns = {
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "domain": F.when(is_ip_address, name).otherwise(domain),
    }
    joined = named_hosts.join(suffix_lengths, "host", "left").fillna(1, ["n_labels"])
    return joined.withColumns(domain_columns).drop("n_labels")


def explode_suffixes(hosts: DataFrame, name_col: str, rules: DataFrame) -> DataFrame:
    """Explode each name into its suffixes (`ending`) of `depth` labels, up to the longest rule."""
    (max_depth,) = rules.agg(F.max(_label_count("ending"))).first()
    depths = F.sequence(
        F.lit(1), F.least(_label_count(name_col), F.lit(max_depth or 1))
    )
    suffix = F.expr(f"substring_index({name_col}, '.', -depth)")
    return hosts.withColumn("depth", F.explode(depths)).withColumn("ending", suffix)


def _label_count(name_col: str) -> Column:
    return F.array_size(F.split(name_col, r"\."))
