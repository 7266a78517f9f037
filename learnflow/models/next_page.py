"""Next-page prediction for site visitors.

Uses a second-order Markov chain: transition counts for each (previous page, current page) pair are
smoothed with the current page's first-order distribution. Unseen contexts back off to a lower order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, min_by, struct

from learnflow.models import training
from learnflow.operators.funnel import route_counts
from learnflow.operators.reuse import cached
from learnflow.schemas import POSITION_KEY, ROUTE_FIELDS
from learnflow.sources.tables import read_jumps
from learnflow.storage.store import Snapshot, Store, Table, Transaction
from learnflow.storage.workspace import resolve_job_dir

DEFAULT_CUTOFF = "2024-03-25"

# Weight of the first-order prior, as a pseudo-count of jumps per second-order context.
_PRIOR_JUMPS = 20
_PREDICTION_TYPE = "struct<predicted_page_id bigint, confidence double>"

BY_ROUTE = Table(
    "by_route",
    f"last_page_id bigint, page_id bigint, guess {_PREDICTION_TYPE}",
    ("last_page_id", "page_id"),
)
BY_PAGE = Table("by_page", f"page_id bigint, guess {_PREDICTION_TYPE}", ("page_id",))
OVERALL = Table("overall", f"guess {_PREDICTION_TYPE}", ())
PREDICTIONS = Table(
    "predictions",
    "partition_id bigint, msg_offset bigint, page_id bigint, next_page_id bigint, "
    "predicted_page_id bigint, confidence double",
    POSITION_KEY,
)


def train(txn: Transaction, jumps: DataFrame) -> None:
    """Save the most likely next page per (previous page, current page), per page, and overall."""
    num = col("num")
    with cached(route_counts(jumps)) as routes:
        targets = routes.groupBy("next_page_id").agg(F.sum(num).alias("num"))
        txn.replace(OVERALL, _most_likely_next_page(targets, [], num, F.sum(num)))
        transitions = routes.groupBy("page_id", "next_page_id").agg(
            F.sum(num).alias("num")
        )
        txn.replace(
            BY_PAGE, _most_likely_next_page(transitions, BY_PAGE.key, num, F.sum(num))
        )

        # Among pages unseen in a context, only the first-order prediction can score highest.
        fallbacks = routes.join(txn.read(BY_PAGE), "page_id").withColumns(
            {"next_page_id": col("guess.predicted_page_id"), "num": lit(0)}
        )
        prior = _PRIOR_JUMPS * num / F.sum(num).over(Window.partitionBy("page_id"))
        candidates = (
            routes.unionByName(fallbacks.drop("guess"))
            .groupBy(*ROUTE_FIELDS)
            .agg(F.sum(num).alias("num"))
            .join(
                transitions.withColumn("prior", prior).drop("num"),
                ["page_id", "next_page_id"],
            )
        )
        smoothed = _most_likely_next_page(
            candidates, BY_ROUTE.key, num + col("prior"), F.sum(num) + _PRIOR_JUMPS
        )
        txn.replace(BY_ROUTE, smoothed)


def predict(model: Snapshot, jumps: DataFrame) -> DataFrame:
    """Add ``predicted_page_id`` and ``confidence`` from a saved model."""
    joined = jumps
    for table in (BY_ROUTE, BY_PAGE):
        lookup = model.read(table).withColumnRenamed("guess", table.name)
        joined = joined.join(lookup, list(table.key), "left")
    prediction = coalesce(BY_ROUTE.name, BY_PAGE.name, model.read(OVERALL).scalar())
    return joined.withColumn("guess", prediction).select(*jumps.columns, "guess.*")


def next_page_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on the jumps that arrived before ``cutoff`` and predict all later ones.

    ``predicted_page_id`` and ``confidence`` come from the saved model and are intended for
    prefetching; page 0 means an exit. The quality table compares the model's accuracy with a
    baseline that always predicts the most frequent next page.
    """

    def accuracy(prediction: Column) -> Column:
        return avg((col("next_page_id") == prediction).cast("int"))

    jumps = read_jumps(spark, data_dir)
    is_train = training.arrived_before(cutoff)
    store = Store(spark, resolve_job_dir(spark, "next_page", output))
    with store.transaction() as txn:
        train(txn, jumps.filter(is_train))
        txn.replace(PREDICTIONS, predict(txn, jumps.filter(~is_train)))
        baseline_page_id = txn.read(OVERALL).first().guess.predicted_page_id
        metrics = txn.read(PREDICTIONS).agg(
            accuracy(col("predicted_page_id")).alias("accuracy"),
            accuracy(lit(baseline_page_id)).alias("baseline_accuracy"),
        )
        training.write_quality_metrics(txn, metrics)
    return store.read(PREDICTIONS)


def _most_likely_next_page(
    candidates: DataFrame, context_cols: Sequence[str], support: Column, total: Column
) -> DataFrame:
    """Return the top next page and its probability per context, breaking ties by smallest id."""
    top_page = min_by("next_page_id", struct(-support, "next_page_id"))
    return candidates.groupBy(*context_cols).agg(
        struct(top_page, F.max(support) / total).alias("guess")
    )
