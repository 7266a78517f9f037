"""Free-text cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from learnflow.functions.text import strip_numbering
from learnflow.sources.tables import read_table


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove full stops and leading digits from each document.

    This strips list numbering such as ``12.``. A full stop in the first position is preserved.
    """
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", strip_numbering(col("text")).alias("cleaned"))
