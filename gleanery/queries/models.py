"""Jobs that train models on text from the catalog and the staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.learning import classifiers, topics, word_vectors
from gleanery.queries import inputs
from gleanery.settings import read_rules
from gleanery.sources.scratch import create_scratch_folder
from gleanery.sources.tables import read_table


def learn_primary_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an industry classifier on catalog text and predict classes for held-out datasets."""
    projects = inputs.read_project_texts(spark, data_dir)
    return classifiers.train_primary_class_model(projects, _create_model_path(spark))


def predict_analysis_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier to detect datasets with analysis files and score held-out datasets."""
    projects = inputs.read_project_texts(spark, data_dir)
    return classifiers.predict_analysis_projects(projects, _create_model_path(spark))


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in the records that match no rule, with the top words for each topic."""
    return topics.discover_topics(
        inputs.staged_texts(spark, data_dir), read_rules(spark, data_dir)
    )


def suggest_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new search terms that are semantically similar to the planned ones."""
    return word_vectors.suggest_search_terms(
        inputs.read_project_texts(spark, data_dir),
        read_table(spark, data_dir, "project_keywords"),
        read_table(spark, data_dir, "search_terms"),
    )


def find_term_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aliases used in method notes for the tools and methods in the planned search terms."""
    return word_vectors.find_term_aliases(
        read_table(spark, data_dir, "project_notes"),
        read_table(spark, data_dir, "search_terms"),
    )


def _create_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/model"
