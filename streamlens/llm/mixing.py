"""Mix sources to target weights with pivotal sampling (dependent rounding), using only Spark SQL expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from streamlens.llm.corpus import (
    with_global_position,
    pack_docs,
    row_digest,
    text_or_empty,
    unpack_docs,
)
from streamlens.llm.workspace import Workspace, workspace
from streamlens.storage import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
# Maximum number of documents per node of the reduction tree.
FAN_IN = 128
# A document is long if its size exceeds this multiple of its source's mean size.
LONG = 2
# Sentinel position for a source's short documents when they are pooled into one sampling unit.
POOL = -1


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words and ``row_key``, as input to ``plan_mixture``."""
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")
    with workspace(docs.sparkSession) as work:
        return work.keep(
            docs.select(
                "doc_id",
                "source",
                word_count.alias("size"),
                row_digest().alias("row_key"),
            )
        )


def plan_mixture(
    word_counts: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add per-row ``copies`` and per-source ``source_size`` and ``target`` to the output of ``compute_word_counts``.

    A budget of ``share`` times the total word count is split by each ``source``'s ``weight`` in ``weights``.
    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed to other sources.

    A document's expected number of copies is its source's target divided by the source size. The fractional
    part is rounded with the pivotal method of Deville and Tillé: mass, in words, is randomly transferred between
    two documents, preserving expectations, so that one is rounded up or down and the other is paired with the
    next document. Total mass is conserved and the last document is rounded to nearest, so each source is within
    half a document of its target. Long documents are resolved first, so that last document is a short one
    unless all the short documents combined cannot absorb a long one's residual.

    A null source is treated as its own source, and sources without a positive weight get no copies. Null and
    empty texts have size 0 and are rounded independently. Duplicate rows and rows without an id are treated as
    ordinary documents. The plan depends on the rows and the seed, not on partitioning. Empty input gives an
    empty plan.
    """
    with workspace(word_counts.sparkSession) as work:
        word_counts = word_counts.withColumn("stratum", F.struct("source"))
        targets = broadcast_if_small(
            _compute_source_targets(word_counts, weights, share, max_copies)
        )
        shuffled, num_positions = with_global_position(
            word_counts, ["source", F.xxhash64(F.lit(seed), "doc_id"), "row_key"], work
        )
        expected_copies = F.least(
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
            F.lit(float(max_copies)),
        )
        rows = shuffled.join(targets, "stratum").withColumns(
            {"whole": F.floor(expected_copies), "fraction": expected_copies % 1}
        )

        selected = _pivotal_sample(rows, num_positions, seed, work)
        is_empty_selected = (F.col("size") == 0) & (
            _uniform(seed, F.col("position")) < F.col("fraction")
        )
        copies = F.col("whole") + F.coalesce("won", is_empty_selected).cast("int")
        plan = rows.join(
            selected.withColumn("won", F.lit(True)), "position", "left"
        ).withColumn("copies", copies)
        return work.keep(
            plan.select(
                "doc_id", "source", "size", "row_key", "source_size", "target", "copies"
            )
        )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document by its number of ``copies`` in ``plan``, which must have been built from ``docs``."""
    copy_counts = (
        plan.groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 0)
    )
    selected_docs = (
        pack_docs(docs, row_key=row_digest())
        .dropDuplicates(["row_key"])
        .join(copy_counts, "row_key")
    )
    return unpack_docs(
        selected_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def _compute_source_targets(
    word_counts: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute one target per source by water-filling: its weight times a common level, up to its cap.

    Sources reach their caps in order of cap / weight. Assuming all preceding sources are capped gives each
    source a lower bound on the level, so the true level is the maximum of these bounds.
    """
    source_weights = weights.groupBy(F.struct("source").alias("stratum")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    size_aggs = F.sum("size").alias("source_size"), (
        F.sum("size") / F.count("*")
    ).alias("mean_size")
    sources = (
        word_counts.groupBy("stratum")
        .agg(*size_aggs)
        .join(source_weights, "stratum", "left")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * max_copies
    fill_order = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "stratum")
    preceding_window = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    full_window = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = share * F.sum("source_size").over(full_window) - F.zeroifnull(
        F.sum(cap).over(preceding_window)
    )
    remaining_weight = F.sum(weight).over(full_window) - F.zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    levels = sources.withColumn(
        "level",
        F.when(weight > 0, F.try_divide(remaining_words, remaining_weight)).otherwise(
            0.0
        ),
    )
    target = F.least(cap, weight * F.max("level").over(full_window))
    return levels.select("stratum", "source_size", "mean_size", target.alias("target"))


def _pivotal_sample(
    rows: DataFrame, num_positions: int, seed: int, work: Workspace
) -> DataFrame:
    """Return the positions of the documents whose number of copies is rounded up.

    Each source's residual long document takes one pivotal step against the pool of all its short documents.
    The pool's new sampling fraction applies to every short document, which preserves their expectations,
    and the short documents are then sampled among themselves.
    """
    is_long = F.col("size") > LONG * F.col("mean_size")
    long_selected, long_residuals = _pivotal_tree_reduce(
        _with_sampling_mass(rows.filter(is_long)), num_positions, seed, work
    )

    short_docs = rows.filter(~is_long)
    pools = short_docs.groupBy("stratum", "fraction").agg(
        F.lit(POOL).alias("position"), F.sum("size").alias("size")
    )
    pool_results = broadcast_if_small(
        _settled(
            long_residuals.union(_with_sampling_mass(pools)).groupBy("stratum"), seed
        )
    )
    pool_is_residual = F.col("holder.position") == POOL
    pool_selected = F.array_contains("won", POOL).cast("double")
    fraction = F.when(
        pool_is_residual, F.col("holder.mass") / F.col("holder.size")
    ).otherwise(pool_selected)
    short_docs = short_docs.drop("fraction").join(
        pool_results.select("stratum", fraction.alias("fraction")), "stratum"
    )

    undecided = _with_sampling_mass(short_docs).union(
        pool_results.filter(~pool_is_residual).select("stratum", "holder.*")
    )
    short_selected, residuals = _pivotal_tree_reduce(
        undecided, num_positions, seed, work
    )
    rounded_up = residuals.filter(2 * F.col("mass") >= F.col("size")).select("position")
    selected = reduce(
        DataFrame.union,
        [*long_selected, pool_results.select(F.explode("won")), *short_selected],
        rounded_up,
    )
    return selected.filter(F.col("position") != POOL)


def _with_sampling_mass(rows: DataFrame) -> DataFrame:
    """Compute the sampling ``mass`` in words (``fraction`` times ``size``) and keep rows where it is positive."""
    mass = F.col("fraction") * F.col("size")
    return rows.filter(mass > 0).select(
        "stratum", "position", "size", mass.alias("mass")
    )


def _pivotal_tree_reduce(
    undecided: DataFrame, num_positions: int, seed: int, work: Workspace
) -> tuple[list[DataFrame], DataFrame]:
    """Return the positions selected at each tree level, and each source's residual document at the root."""
    selected, width = [], 1
    while width < num_positions:
        width *= FAN_IN
        level = work.store(
            _settled(
                undecided.groupBy("stratum", F.expr(f"position div {width}")), seed
            )
        )
        selected.append(level.select(F.explode("won")))
        undecided = level.select("stratum", "holder.*")
    return selected, undecided


def _settled(nodes: GroupedData, seed: int) -> DataFrame:
    """Run sequential pivotal sampling per node, returning selected positions (``won``) and the residual (``holder``)."""
    entries = F.sort_array(F.collect_list(F.struct("position", "size", "mass"))).alias(
        "entries"
    )
    initial_state = F.struct(
        F.col("entries")[0].alias("holder"),
        F.array().cast("array<bigint>").alias("won"),
    )
    final_state = F.aggregate(
        F.slice("entries", 2, FAN_IN),
        initial_state,
        lambda state, entry: _pivotal_step(state, entry, seed),
    )
    return nodes.agg(entries).select("stratum", F.inline(F.array(final_state)))


def _pivotal_step(state: Column, entry: Column, seed: int) -> Column:
    """Apply one pivotal step to the current residual document and the next document."""
    residual = state["holder"]
    total_mass = residual["mass"] + entry["mass"]

    def build_state(document: Column, mass: Column, selected: Column) -> Column:
        return F.struct(
            document.withField("mass", mass).alias("holder"), selected.alias("won")
        )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        saturated_state = build_state(
            donor,
            total_mass - recipient["size"],
            F.array_append(state["won"], recipient["position"]),
        )
        return F.when(total_mass >= recipient["size"], saturated_state).otherwise(
            build_state(recipient, total_mass, state["won"])
        )

    gain = F.least(residual["size"], total_mass) - residual["mass"]
    loss = F.least(entry["size"], total_mass) - entry["mass"]
    residual_is_recipient = (
        _uniform(seed, residual["position"], entry["position"]) * (gain + loss) < loss
    )
    return F.when(residual_is_recipient, transfer_mass(residual, entry)).otherwise(
        transfer_mass(entry, residual)
    )


def _uniform(seed: int, *values: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(2**53)
