"""Resample sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target determines the expected number of copies of each of its documents, such as 1.4. Rounding each
document independently would miss the target due to sampling variance. Instead, each step randomly transfers
probability between two undecided documents until one reaches 0 or 1, preserving each document's expectation and
their combined word count. The other document carries over to the next step. Steps run as a tree reduction with
bounded fan-in, so a source of any size can be distributed across tasks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stayward.functions.bounded import prepare_lookup
from stayward.functions.expressions import (
    DEFAULT_SEED,
    ceil_div,
    number,
    ratio_or_zero,
    seeded_hash,
)
from stayward.functions.ordering import with_rank
from stayward.functions.running import with_running_values
from stayward.llm.columns import uniform, word_count
from stayward.session import checkpoint

FAN_IN = 64


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``weights`` round-robin to sources in code-point order, nulls last."""
    ranked = with_rank(docs.select("source").distinct(), [asc_nulls_last("source")])
    weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_idx).alias("weight"),
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("source_key")


def _sampling_unit_key() -> Column:
    """Build the key that groups a document and its duplicate rows into one sampling unit."""
    return struct(
        "doc_id", xxhash64("source", isnull("source"), "text").alias("content")
    ).alias("unit")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common scale factor, up to its cap.

    Sources saturate in ascending order of cap divided by weight. Assuming that the first ``k`` are saturated gives
    a candidate scale factor for the rest, and the true scale factor is the largest candidate.
    """
    totals = sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.max(number("weight")).alias("weight")
    )
    sources = checkpoint(
        totals.join(source_weights, "source_key", "left").withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "cap": col("source_size") * max_copies,
            }
        )
    )
    cap, weight = col("cap"), col("weight")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    running_totals = with_running_values(
        sources.filter(weight > 0), [cap / weight, "source_key"], sums=["cap", "weight"]
    )
    remaining_weight = (
        greatest(col("total_weight") - col("running_weight"), lit(0.0)) + weight
    )
    [scale] = running_totals.agg(
        F.max((budget - (col("running_cap") - cap)) / remaining_weight)
    ).first()
    return sources.select(
        "source_key",
        "source_size",
        "n_docs",
        least(cap, weight * (scale or 0.0)).alias("target"),
    )


def _pivotal_step(state: Column, candidate: Column, seed: int) -> Column:
    """Apply one pivotal rounding step. ``mass`` is a unit's word count times its probability of an extra copy."""
    pivot = state["holder"]
    total_mass = pivot["mass"] + candidate["mass"]
    max_mass = least(total_mass, pivot["words"])
    min_mass = greatest(total_mass - candidate["words"], lit(0.0))
    random_value = uniform(seeded_hash(seed, "pivot", pivot["unit"], candidate["unit"]))

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_rounded_up = struct(
            donor.withField("mass", total_mass - recipient["words"]).alias("holder"),
            array_append(state["raised"], recipient["unit"]).alias("raised"),
        )
        donor_rounded_down = struct(
            recipient.withField("mass", total_mass).alias("holder"),
            state["raised"].alias("raised"),
        )
        return when(total_mass >= recipient["words"], recipient_rounded_up).otherwise(
            donor_rounded_down
        )

    pivot_is_recipient = random_value * (max_mass - min_mass) < pivot["mass"] - min_mass
    return when(pivot_is_recipient, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )


def _reduce_level(candidates: DataFrame, seed: int) -> DataFrame:
    """Reduce each tree node to its rounded-up units (``raised``) and the unit with the residual fraction (``holder``).

    Long documents are processed first, so the residual tends to end up on a short one.
    """
    nodes = candidates.groupBy("source_key", "node").agg(
        sort_array(collect_list("holder"), asc=False).alias("queue")
    )
    queue = col("queue")
    initial_state = struct(
        queue[0].alias("holder"), F.slice(queue["unit"], 1, 0).alias("raised")
    )
    final_state = aggregate(
        F.slice(queue, 2, size(queue)),
        initial_state,
        lambda acc, x: _pivotal_step(acc, x, seed),
    )
    return checkpoint(nodes.select("source_key", "node", inline(array(final_state))))


def _select_rounded_up_units(
    allocations: DataFrame, max_docs: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the units whose ``fraction`` is rounded up to a full copy."""
    units = (
        allocations.filter((col("fraction") > 0) & (col("size") > 0))
        .groupBy("source_key", "unit", "fraction", "n_docs")
        .agg(F.sum("size").cast("double").alias("words"))
    )
    leaves = units.select(
        "source_key",
        pmod(seeded_hash(seed, "leaf", "unit"), ceil_div(col("n_docs"), fan_in)).alias(
            "node"
        ),
        struct("words", "unit", (col("words") * col("fraction")).alias("mass")).alias(
            "holder"
        ),
    )
    levels = [_reduce_level(leaves, seed)]
    while fan_in ** len(levels) < max_docs:
        levels.append(
            _reduce_level(
                levels[-1].withColumn("node", floor(col("node") / fan_in)), seed
            )
        )
    rounded_up_residuals = (
        levels[-1]
        .filter(2 * col("holder.mass") >= col("holder.words"))
        .select("holder.unit")
    )
    return reduce(
        DataFrame.union,
        [level.select(explode("raised")) for level in levels],
        rounded_up_residuals,
    )


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if budget_share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "Mixing needs a budget of 0 or more, at least one copy and a fan-in of at least two."
        )
    sizes = checkpoint(
        docs.select(
            _sampling_unit_key(), _source_key(), word_count("text").alias("size")
        )
    )
    targets = prepare_lookup(
        _compute_source_targets(sizes, weights, float(budget_share), max_copies)
    )
    expected_copies = when(
        col("size") > 0, ratio_or_zero(col("target"), col("source_size"))
    ).otherwise(0.0)
    allocations = sizes.join(targets, "source_key").withColumn(
        "fraction", expected_copies - floor(expected_copies)
    )
    rounded_up = _select_rounded_up_units(
        allocations, targets.agg(F.max("n_docs")).first()[0] or 0, fan_in, seed
    )
    return allocations.join(
        rounded_up.withColumn("extra", lit(1)), "unit", "left"
    ).withColumn(
        "copies", (floor(expected_copies) + coalesce("extra", lit(0))).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = DEFAULT_SEED,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` per ``doc_id, source, text`` row.

    The budget is ``budget_share`` of the total word count, allocated to sources by ``weights`` (``source, weight``).
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to other sources.
    The single residual fraction per source is rounded to the nearest copy, so the source's sampled word count is
    within half a document of its target. The sample depends on the seed and the rows, not on their partitioning.

    Null is a valid source and ID. Null or empty texts and sources without a positive weight get no copies. If a
    source has several weights, the highest is used. Duplicate rows are all counted and are rounded together.
    Other columns are ignored, and empty input produces an empty plan.
    """
    return _build_mix_plan(
        docs, weights, budget_share, max_copies, seed, fan_in
    ).select(
        "unit.doc_id",
        "source_key.source",
        "size",
        "source_size",
        "target",
        "copies",
        (col("copies") * col("size")).alias("taken"),
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Repeat each row by its ``copies`` count from ``plan_mix``, preserving all columns."""
    plan = _build_mix_plan(docs, weights, budget_share, max_copies, seed, FAN_IN)
    copy_counts = checkpoint(
        plan.filter(col("copies") > 0).select("unit", "copies").distinct()
    )
    return (
        docs.select(_sampling_unit_key(), struct("*").alias("row"))
        .join(copy_counts, "unit")
        .select(inline(array_repeat("row", col("copies"))))
    )
