"""Root cause analysis for download failures."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.measures import is_failing, coalesce_zero, sums
from streamlens.operators.access_log import readable_requests
from streamlens.operators.components import connected_components
from streamlens.operators.joins import skew_join, with_group_aggregates
from streamlens.operators.overlap import (
    MIN_SHARED,
    meets_overlap_threshold,
    jaccard_self_join,
)
from streamlens.operators.windows import download_sums
from streamlens.sources.tables import ACCESS_LINES
from streamlens.storage import materialize

SEVERE_FAILURE_THRESHOLD = 2
MIN_OVERLAP_RATIO = Fraction(1, 10)
ATTRIBUTION_ITERATIONS = 10


def co_failing_package_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group packages that repeatedly fail together into connected components.

    Two packages are linked if they share at least two severe windows and their sets of severe windows have
    a Jaccard similarity of at least 0.1. A package's edges depend only on its signature: its severe window
    count and the severe windows it shares with any other package. An outage gives many packages the same
    signature, so one representative is used per signature and their edges are counted rather than enumerated.
    """
    windows = download_sums(readable_requests(ACCESS_LINES.read(spark, data_dir)))
    severe_windows = windows.filter(
        is_failing() & (F.col("failure") >= SEVERE_FAILURE_THRESHOLD)
    )
    severe_windows = materialize(
        severe_windows.select("package", F.unix_millis("window_start").alias("start"))
    )
    severe_windows = with_group_aggregates(
        severe_windows, ["package"], F.count("*").alias("size")
    ).filter(F.col("size") >= MIN_SHARED)
    shared_starts = F.sort_array(
        F.collect_list(F.when(F.col("holders") > 1, F.col("start")))
    )
    signature = F.unhex(
        F.sha2(F.concat_ws(",", "size", shared_starts.cast("array<string>")), 256)
    )
    packages = materialize(
        with_group_aggregates(severe_windows, ["start"], F.count("*").alias("holders"))
        .groupBy("package", "size")
        .agg(signature.alias("kind"), F.size(shared_starts).alias("shared"))
    )
    signatures = packages.groupBy("kind", "size", "shared").agg(
        F.min("package").alias("name"), F.count("*").alias("copies")
    )
    signatures = materialize(signatures)
    representative_windows = severe_windows.withColumnRenamed("package", "name").join(
        signatures, "name", "left_semi"
    )
    window_sets = materialize(
        representative_windows.groupBy("name").agg(
            F.collect_list("start").alias("elements")
        )
    )
    edges = materialize(jaccard_self_join(window_sets, MIN_OVERLAP_RATIO))

    symmetric_edges = edges.toDF("name", "partner").unionByName(
        edges.toDF("partner", "name")
    )
    neighbors = symmetric_edges.join(
        signatures.select(F.col("name").alias("partner"), "copies"), "partner"
    )
    linked_within_signature = meets_overlap_threshold(
        F.col("shared"), 2 * F.col("size"), MIN_OVERLAP_RATIO
    )
    linked_signatures = (
        signatures.join(
            neighbors.groupBy("name").agg(F.sum("copies").alias("partners")),
            "name",
            "left",
        )
        .join(
            connected_components(edges, "one", "other").withColumnRenamed(
                "node", "name"
            ),
            "name",
            "left",
        )
        .withColumn("group_key", F.coalesce("component", "name"))
        .withColumn(
            "link_count",
            coalesce_zero(F.when(linked_within_signature, F.col("copies") - 1))
            + coalesce_zero("partners"),
        )
        .filter(F.col("link_count") > 0)
    )
    grouped_signatures = with_group_aggregates(
        linked_signatures, ["group_key"], F.sum("copies").alias("group_size")
    )
    members = skew_join(
        packages.select("package", "kind"), grouped_signatures, ["kind"]
    )
    return members.select(
        "package",
        "group_key",
        "group_size",
        "link_count",
        F.col("size").alias("severe_windows"),
    )


def host_package_fault_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose failures into a per-package rate and a per-host factor, so that the two are not confounded."""
    requests = readable_requests(
        ACCESS_LINES.read(spark, data_dir).filter(F.col("edge_host").isNotNull())
    )
    counts = requests.groupBy("package", "edge_host").agg(
        F.count("*").alias("downloads"), *sums("failure")
    )
    return attribute_faults(counts)


def attribute_faults(
    counts: DataFrame, iterations: int = ATTRIBUTION_ITERATIONS
) -> DataFrame:
    """Fit ``failure = downloads * package effect * host effect`` by iterative proportional fitting.

    ``counts`` has one row per package and host. Host effects are checkpointed after each iteration and
    joined back to the counts.
    """
    package_window = Window.partitionBy("package")
    exposure = F.col("downloads") * F.col("effect")
    package_effect = _ratio(
        F.sum("failure").over(package_window), F.sum(exposure).over(package_window)
    )
    host_effect = _ratio(F.sum("failure"), F.sum(exposure))
    totals = sums("downloads", "failure")

    base_counts = materialize(counts)
    weighted_counts = base_counts.withColumn("effect", F.lit(1.0))
    for _ in range(iterations):
        fitted = weighted_counts.withColumn("effect", package_effect)
        hosts = materialize(
            fitted.groupBy("edge_host").agg(*totals, host_effect.alias("effect"))
        )
        weighted_counts = base_counts.join(
            hosts.select("edge_host", "effect"), "edge_host"
        )
    packages = fitted.groupBy("package").agg(*totals, F.max("effect").alias("effect"))

    def label_effects(effects: DataFrame, kind: str) -> DataFrame:
        return effects.select(F.lit(kind), "*").toDF(
            "kind", "subject", "downloads", "failure", "effect"
        )

    return label_effects(packages, "package").unionByName(label_effects(hosts, "host"))


def _ratio(failures: Column, exposure: Column) -> Column:
    return coalesce_zero(F.try_divide(failures, exposure))
