"""Expected profit of retention campaigns.

The expected profit of contacting a customer is ``churn_proba * save_rate * customer_value - contact_cost``.
Probabilities are assumed to be calibrated. Class-balanced models overestimate them, so check
``metrics.calibration_curve`` first.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from stayward.functions.bounded import create_local_df
from stayward.functions.expressions import ratio_or_zero, sum_or_zero
from stayward.functions.running import with_running_values
from stayward.operators.targeting import Strategy, scored_customers, target_conditions
from stayward.session import checkpoint


@dataclass(frozen=True)
class Scenario:
    """Campaign assumptions. ``save_rate`` is the probability that a contact retains a would-be churner."""

    scenario: str
    save_rate: float
    customer_value: float
    contact_cost: float


# The standard planning assumptions.
BASELINE = Scenario("baseline", 0.2, 200.0, 5.0)
CONSERVATIVE = Scenario("conservative", 0.1, 150.0, 5.0)
OPTIMISTIC = Scenario("optimistic", 0.3, 250.0, 5.0)
STANDARD_SCENARIOS = (BASELINE, CONSERVATIVE, OPTIMISTIC)

_SCENARIO_SCHEMA = (
    "scenario string, save_rate double, customer_value double, contact_cost double"
)

# Enough iterations to narrow [0, 2] to two adjacent doubles, even near zero.
_BISECTION_ITERATIONS = 1076


def create_scenario_df(
    spark: SparkSession, scenarios: Sequence[Scenario] = STANDARD_SCENARIOS
) -> DataFrame:
    return create_local_df(spark, map(astuple, scenarios), _SCENARIO_SCHEMA)


def _explode_scenarios(scenarios: Sequence[Scenario]) -> Column:
    """Return a generator expression that repeats an aggregated row per scenario and adds the scenario's fields."""
    structs = array(*[struct(*map(lit, astuple(scenario))) for scenario in scenarios])
    return inline(structs.cast(f"array<struct<{_SCENARIO_SCHEMA}>>"))


def with_expected_value(
    targeted_df: DataFrame, scenario: Scenario = BASELINE
) -> DataFrame:
    """Add each customer's expected saves, revenue, cost and profit; all are 0 where ``target`` is 0."""
    expected_saved = col("target") * col("churn_proba") * scenario.save_rate
    revenue = expected_saved * scenario.customer_value
    cost = col("target") * float(scenario.contact_cost)
    return targeted_df.withColumns(
        {
            "expected_saved": expected_saved,
            "expected_revenue": revenue,
            "cost": cost,
            "expected_profit": revenue - cost,
        }
    )


def _campaign_aggregates(n_scored: Column, n_targeted_col: str) -> list[Column]:
    return [
        n_scored.alias("n_scored"),
        sum_or_zero(n_targeted_col).alias("n_targeted"),
        *[
            sum_or_zero(name).alias(name)
            for name in ("expected_saved", "expected_revenue", "cost")
        ],
        (sum_or_zero("expected_revenue") - sum_or_zero("cost")).alias("profit"),
    ]


def campaign_total(expected_value_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``with_expected_value`` into one row of counts, saves, revenue, cost and ``profit``."""
    return expected_value_df.agg(*_campaign_aggregates(count("*"), "target"))


def campaign_total_by_region(
    expected_value_df: DataFrame, region_col: str
) -> DataFrame:
    """Compute ``campaign_total`` per ``scope``: each 'region', 'unknown' for null regions, and the overall 'total'."""
    regions_df = checkpoint(
        expected_value_df.groupBy(region_col).agg(
            *_campaign_aggregates(count("*"), "target")
        )
    )
    total_df = regions_df.agg(
        lit("total").alias("scope"),
        lit("").alias(region_col),
        *_campaign_aggregates(sum_or_zero("n_scored"), "n_targeted"),
    )
    scope = when(col(region_col).isNull(), "unknown").otherwise("region")
    return total_df.unionByName(
        regions_df.withColumns(
            {"scope": scope, region_col: coalesce(region_col, lit(""))}
        )
    )


def compare_strategies(
    customers_df: DataFrame,
    strategies: Mapping[str, Strategy],
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
) -> DataFrame:
    """Compute the expected revenue, cost and profit of each strategy under each scenario.

    Profit is linear in the target count and summed risk, so scenarios are applied to one aggregated row per strategy.
    """
    conditions = target_conditions(customers_df, list(strategies.values()))
    strategy_aggs = [
        struct(
            lit(name).alias("strategy"),
            count_if(condition).alias("n_targeted"),
            sum_or_zero(when(condition, col("churn_proba"))).alias("risk"),
        )
        for name, condition in zip(strategies, conditions, strict=True)
    ]
    revenue = col("risk") * col("save_rate") * col("customer_value")
    cost = col("n_targeted") * col("contact_cost")
    return (
        scored_customers(customers_df)
        .agg(array(*strategy_aggs).alias("lists"))
        .select(inline("lists"))
        .select("*", _explode_scenarios(scenarios))
        .withColumns(
            {"expected_revenue": revenue, "cost": cost, "profit": revenue - cost}
        )
        .select(
            "strategy", "scenario", "n_targeted", "expected_revenue", "cost", "profit"
        )
    )


def profit_curve(customers_df: DataFrame, scenario: Scenario = BASELINE) -> DataFrame:
    """Compute expected recall, cost, profit and random-targeting profit for every campaign size ``k`` from 0.

    ``is_best`` marks the smallest size that maximises profit, where the next contact is no longer profitable.
    """
    scored_df = scored_customers(customers_df).select(
        "customer_id", "churn_proba", lit(1).alias("contacts")
    )
    revenue_per_churner = scenario.save_rate * scenario.customer_value

    def is_profitable(risk_col: str) -> Column:
        return coalesce(
            col(risk_col) * revenue_per_churner > scenario.contact_cost, lit(False)
        )

    k = col("running_contacts")
    running_risk = col("running_churn_proba")
    total_risk = col("total_churn_proba")
    cost = k * float(scenario.contact_cost)
    metrics = {
        "expected_recall": ratio_or_zero(running_risk, total_risk),
        "cost": cost,
        "profit": revenue_per_churner * running_risk - cost,
        "random_profit": k
        * (
            revenue_per_churner * (total_risk / col("total_contacts"))
            - scenario.contact_cost
        ),
    }
    sort_keys = [-col("churn_proba"), "customer_id"]
    curve_df = with_running_values(
        scored_df,
        sort_keys,
        sums=["contacts", "churn_proba"],
        following=["churn_proba"],
    ).select(
        k.alias("k"),
        *[value.alias(name) for name, value in metrics.items()],
        (is_profitable("churn_proba") & ~is_profitable("next_churn_proba")).alias(
            "is_best"
        ),
    )
    origin_df = scored_df.agg(
        lit(0).cast("long").alias("k"),
        *[lit(0.0).alias(name) for name in metrics],
        (count_if(is_profitable("churn_proba")) == 0).alias("is_best"),
    )
    return origin_df.unionByName(curve_df)


def _expected_contact_profit(risk: Column) -> Column:
    return risk * col("save_rate") * col("customer_value") - col("contact_cost")


def _break_even_risk() -> Column:
    """Find the smallest double at which a contact is profitable. The result exceeds 1 if no probability qualifies.

    Uses bisection because dividing the cost by ``save_rate * customer_value`` could be off by one ULP and
    misclassify a whole group of customers with tied scores.
    """

    def bisect_step(bounds: Column, _: Column) -> Column:
        midpoint = (bounds[0] + bounds[1]) / 2
        return when(
            _expected_contact_profit(midpoint) > 0, array(bounds[0], midpoint)
        ).otherwise(array(midpoint, bounds[1]))

    return aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), lit([0.0, 2.0]), bisect_step
    )[1]


def find_best_campaign_size(
    customers_df: DataFrame, scenarios_df: DataFrame
) -> DataFrame:
    """Return the optimal campaign size, lowest targeted churn probability and expected profit for each scenario.

    Each scenario is unioned with the scores as a marker row at its break-even risk, where it picks up the running
    sums in descending score order. The cost therefore scales with scores plus scenarios, not with their product.
    """
    risk = col("churn_proba")
    scenario_cols = ["scenario", "save_rate", "customer_value", "contact_cost"]
    score_counts_df = (
        scored_customers(customers_df).groupBy("churn_proba").agg(count("*").alias("n"))
    )
    markers_df = scenarios_df.select(
        *scenario_cols, _break_even_risk().alias("churn_proba"), lit(0).alias("n")
    )
    combined_df = score_counts_df.unionByName(
        markers_df, allowMissingColumns=True
    ).withColumn("risk", col("n") * risk)
    is_marker = col("n") == 0
    best_size = col("running_n")
    ranked_df = checkpoint(
        with_running_values(
            combined_df, [-risk, is_marker, "scenario"], sums=["n", "risk"]
        )
    )
    cutoffs_df = ranked_df.filter(~is_marker).select(
        "running_n", risk.alias("min_proba")
    )

    def expected_profit(mean_risk: Column) -> Column:
        return when(
            best_size > 0, best_size * _expected_contact_profit(mean_risk)
        ).otherwise(0.0)

    return (
        ranked_df.filter(is_marker)
        .join(cutoffs_df, "running_n", "left")
        .select(
            "scenario",
            best_size.alias("best_size"),
            "min_proba",
            greatest(
                expected_profit(try_divide("running_risk", best_size)), lit(0.0)
            ).alias("profit"),
            expected_profit(try_divide("total_risk", "total_n")).alias("random_profit"),
        )
    )
