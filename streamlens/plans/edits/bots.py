"""Bot edit detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.measures import byte_change, coalesce_zero, sums
from streamlens.functions.times import MINUTE_MS, ms_between, period_start
from streamlens.operators import learning
from streamlens.sources.tables import EDIT_EVENTS
from streamlens.storage import materialize, new_scratch_path

SITE_FLAGS = ["is_minor", "is_new", "is_unpatrolled", "is_special", "is_talk"]


def bot_edit_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each edit's bot probability from edit rate, size and flags, to detect unflagged bots.

    Trains on the first three quarters of the history, saves the model as ``model``, and scores the last
    quarter. Uses edit-level features and user-level aggregates up to the end of the edit's minute.
    No feature is derived from the text of the user name or from any edit's ``is_bot`` label.
    """
    model_path = f"{output or new_scratch_path(spark, 'bot-model')}/model"
    events = EDIT_EVENTS.read(spark, data_dir)
    cutoff = learning.holdout_start(events, "arrival_ts")
    edit_features = {
        **{flag: coalesce_zero(F.col(flag).cast("int")) for flag in SITE_FLAGS},
        "size": F.log1p(F.abs(byte_change())),
        "summary_size": F.log1p(coalesce_zero(F.octet_length("edit_summary"))),
    }
    edits = materialize(
        events.withColumns(
            {**edit_features, "minute": period_start("arrival_ts", MINUTE_MS)}
        )
        .select("seq", "arrival_ts", "minute", "user_name", "is_bot", *edit_features)
        .distinct()
    )
    user_features = _compute_user_features(edits, list(edit_features))
    features = [
        F.col(name)
        for name in (*edit_features, *user_features.drop("user_name", "minute").columns)
    ]
    enriched_edits = edits.join(user_features, ["user_name", "minute"], "left")
    examples = materialize(
        enriched_edits.select(
            "seq", "arrival_ts", "is_bot", learning.feature_array(*features)
        )
    )

    is_training = F.col("arrival_ts") < cutoff
    learning.train_classifier(
        examples.filter(is_training & F.col("is_bot").isNotNull()),
        "is_bot",
        len(features),
        model_path,
    )
    return learning.with_probability(
        examples.filter(~is_training).drop("arrival_ts"), "bot_score", model_path
    )


def _compute_user_features(edits: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Compute edit rates and running feature means per user and minute (at most 1,440 rows per user per day)."""
    user_edits = edits.filter(F.col("user_name").isNotNull())
    minute_totals = user_edits.groupBy("user_name", "minute").agg(
        F.count("*").alias("edits"), *sums(*feature_cols)
    )
    user_window = Window.partitionBy("user_name").orderBy("minute")
    cumulative_edits = F.sum("edits").over(user_window)
    return minute_totals.select(
        "user_name",
        "minute",
        F.lit(True).alias("has_history"),
        F.log("edits").alias("pace"),
        F.log(cumulative_edits / F.count("*").over(user_window)).alias("usual_pace"),
        F.log(cumulative_edits).alias("experience"),
        F.log(
            ms_between(F.lag("minute").over(user_window), "minute") / MINUTE_MS
        ).alias("pause"),
        *(
            (F.sum(name).over(user_window) / cumulative_edits).alias(f"usual_{name}")
            for name in feature_cols
        ),
    )
