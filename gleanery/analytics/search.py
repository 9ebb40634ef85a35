"""Full-text search over the catalog's datasets, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.analytics.datasets import latest_projects
from gleanery.functions.text import tokens
from gleanery.sizing import collect_settings
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import create_literal_table

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75
# Round scores to this many decimals so that floating-point summation order can't change a rank.
SCORE_DECIMALS = 9


def catalog_search(projects: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` datasets per distinct `query_string`, matching on title and description.

    Each document is tokenized once, keeping only its length and the tokens that occur in a query.
    The only broadcast table has one row per query token.
    """
    query_tokens = queries.select(
        "query_string", F.explode(tokens("query_string")).alias("token")
    )
    query_token_rows = collect_settings(query_tokens.distinct(), "query tokens")
    vocabulary = sorted({row.token for row in query_token_rows})

    tokenized = projects.withColumn(
        "tokens", tokens(F.concat_ws(" ", "title", "description"))
    )
    documents = tokenized.withColumns(
        {
            "length": F.size("tokens"),
            "tokens": F.filter("tokens", lambda token: token.isin(vocabulary)),
        }
    )
    datasets = materialize(
        latest_projects(documents, "length", "tokens").select("id", "length", "tokens")
    )
    corpus_stats = datasets.selectExpr(
        "struct(count(*) AS n, avg(length) AS mean_length)"
    ).scalar()

    doc_freq = F.col("count")
    idf_weights = (
        datasets.select(F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .count()
        .withColumn("corpus", corpus_stats)
        .withColumn(
            "rarity", F.log(1 + (F.col("corpus.n") - doc_freq + 0.5) / (doc_freq + 0.5))
        )
        .join(
            create_literal_table(
                projects.sparkSession, query_token_rows, query_tokens.schema
            ),
            "token",
        )
    )
    term_freq = F.size("tokens") - F.size(F.array_remove("tokens", F.col("token")))
    relative_length = F.col("length") / F.col("corpus.mean_length")
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    term_score = F.col("rarity") * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
    rank_window = Window.partitionBy("query_string").orderBy(F.desc("score"), "id")
    return (
        datasets.withColumn("token", F.explode(F.array_distinct("tokens")))
        .join(F.broadcast(idf_weights), "token")
        .groupBy("query_string", "id")
        .agg(F.round(F.sum(term_score), SCORE_DECIMALS).alias("score"))
        .withColumn("hit_rank", F.row_number().over(rank_window))
        .filter(F.col("hit_rank") <= k)
        .selectExpr("query_string", "hit_rank", "id AS project_id", "score")
    )
