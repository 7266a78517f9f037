"""Cluster accounts by shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, nullif

from learnflow.operators import parsing
from learnflow.operators.components import connected_components
from learnflow.operators.joins import skew_join
from learnflow.sources.tables import read_views
from learnflow.storage.workspace import materialised


def account_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share devices, to find households, classrooms and shared logins.

    Returns one row per signed-in userid, with its cluster's smallest userid as ``cluster_id`` and
    the cluster's account and device counts. Accounts are linked transitively.

    Each account gets an edge to the smallest userid on its device, the anchor. This gives the same
    connected components as linking all pairs, with only one edge per account and device.
    """
    device = nullif("device_id", lit("")).alias("device")
    views = parsing.filter_signed_in(read_views(spark, data_dir, ["uid", "device_id"]))
    user_devices = materialised(views.select("userid", device).distinct())
    anchors = (
        user_devices.dropna().groupBy("device").agg(F.min("userid").alias("anchor"))
    )
    edges = (
        skew_join(user_devices, anchors, ["device"], "inner")
        .select("userid", "anchor")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "userid")

    # Attribute each device to its anchor account so it is counted once per cluster.
    accounts = materialised(
        anchors.withColumnRenamed("anchor", "userid")
        .unionByName(user_devices.select("userid"), allowMissingColumns=True)
        .groupBy("userid")
        .agg(count("device").alias("devices"))
        .join(components, "userid", "left")
        .withColumn("component", coalesce("component", "userid"))
    )
    clusters = accounts.groupBy("component").agg(
        F.min("userid").alias("cluster_id"),
        count("*").alias("n_accounts"),
        F.sum("devices").alias("n_devices"),
    )
    return skew_join(accounts, clusters, ["component"], "inner").drop(
        "component", "devices"
    )
