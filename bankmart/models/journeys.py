"""Attribute card sales to promotion types using a Markov chain of customer journeys.

Follows Anderl et al., "Mapping the Customer Journey" (2016): each promotion type is credited by
its removal effect, the drop in conversion probability when journeys can no longer pass through it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.operators.joins import skew_aware_join
from bankmart.reports.upgrades import first_acquired
from bankmart.settings import CREDIT_CARD, DEFAULTS, Settings
from bankmart.sources.feeds import CONTACTS, HOLDINGS
from bankmart.sources.storage import Scratch, materialize
from bankmart.sources.tidy import normalize_feed

# Probabilities this small relative to the conversion probability are treated as rounding error.
_TOLERANCE = 1e-12

# Uppercase to avoid collisions with normalised promotion types.
START, WON, LOST = "START", "WON", "LOST"


def count_transitions(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count journey transitions from each ``state`` to each ``next_state``.

    A journey is a customer's distinct (date, promotion type) pairs, up to ``won_on`` if converted.
    Deduplicating first limits even the most active customer to one row per date and type.
    """
    window = Window.partitionBy("customer_id").orderBy("sent_date", "promotion_type")
    channel = F.col("promotion_type")
    end_state = F.when(F.isnull("won_on"), LOST).otherwise(WON)
    steps = (
        touches.distinct()
        .join(conversions, "customer_id", "left")
        .filter(F.isnull("won_on") | (F.col("sent_date") <= F.col("won_on")))
        .select(
            channel.alias("state"),
            F.coalesce(F.lead(channel).over(window), end_state).alias("next_state"),
            F.lag(channel).over(window).isNull().alias("is_first"),
        )
    )
    edge = F.struct("state", "next_state")
    start_edge = F.struct(
        F.lit(START).alias("state"), F.col("state").alias("next_state")
    )
    edges = F.when(F.col("is_first"), F.array(start_edge, edge)).otherwise(
        F.array(edge)
    )
    return steps.select(F.inline(edges)).groupBy("state", "next_state").count()


def compute_removal_effects(transition_counts: DataFrame) -> DataFrame:
    """Compute the touch count and removal effect of each promotion type.

    Removing a state reduces the conversion probability by the probability of ever reaching that
    state times the probability of converting from it.
    """
    transition_counts = materialize(transition_counts)
    states = transition_counts.groupBy("state").agg(F.sum("count").alias("touches"))
    transition_probs = skew_aware_join(
        transition_counts.filter(F.col("next_state") != LOST), states, ["state"]
    ).select("state", "next_state", (F.col("count") / F.col("touches")).alias("chance"))
    visits = compute_expected_visits(transition_probs, states.select("state"))
    state = F.col("state")
    next_state = F.col("next_state")
    conditions = {
        "from_start": state == START,
        "returns": state == next_state,
        "wins": next_state == WON,
    }
    visits_by_type = visits.groupBy(
        F.when(state == START, next_state).otherwise(state).alias("state")
    ).agg(
        *(
            F.sum(F.when(cond, F.col("visits"))).alias(name)
            for name, cond in conditions.items()
        )
    )
    conversion_visits = visits.filter((state == START) & (next_state == WON))
    (base_prob,) = conversion_visits.agg(F.zeroifnull(F.sum("visits"))).first()
    raw_prob = base_prob - F.col("from_start") / F.col("returns") * F.zeroifnull("wins")
    prob_after_removal = F.when(raw_prob > _TOLERANCE * base_prob, raw_prob).otherwise(
        0.0
    )
    return (
        states.filter(state != START)
        .join(visits_by_type, "state")
        .select(
            state.alias("promotion_type"),
            "touches",
            prob_after_removal.alias("win_chance_without"),
            (1 - F.try_divide(prob_after_removal, F.lit(base_prob))).alias(
                "removal_effect"
            ),
        )
    )


def compute_expected_visits(
    transition_probs: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute the expected ``visits`` from each ``state`` to each reachable ``next_state``.

    For transition matrix Q, this is I + Q + Q^2 + ... = (I + Q)(I + Q^2)(I + Q^4)...
    Each iteration is one join that doubles the path length covered, so the iteration count is
    logarithmic in that length. Iteration stops once the remaining probability mass is negligible.
    """
    identity = states.select("state", "state", F.lit(0.0), F.lit(1.0))
    with Scratch(transition_probs.sparkSession) as scratch:
        pairs = scratch.store(
            transition_probs.withColumn("visits", F.lit(0.0)).union(identity)
        )
        while not pairs.filter(F.col("chance") > _TOLERANCE**2).isEmpty():
            right = pairs.filter(F.col("chance") > 0).select(
                "state", "next_state", "chance"
            )
            left = pairs.withColumnRenamed("next_state", "via")
            joined = skew_aware_join(
                left, right.toDF("via", "next_state", "then"), ["via"], "inner"
            )
            products = (F.col(name) * F.col("then") for name in ("chance", "visits"))
            next_pairs = (
                pairs.withColumn("chance", F.lit(0.0))
                .union(joined.select("state", "next_state", *products))
                .groupBy("state", "next_state")
                .agg(F.sum("chance").alias("chance"), F.sum("visits").alias("visits"))
            )
            previous, pairs = pairs, scratch.store(next_pairs)
            scratch.release(previous)
        return scratch.keep(pairs).drop("chance")


def channel_removal_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the drop in card conversion probability when each promotion type is removed."""
    touch_cols = ["customer_id", "sent_date", "promotion_type"]
    touches = normalize_feed(CONTACTS.read(spark, data_dir), settings, touch_cols)
    conversions = first_acquired(
        HOLDINGS.read(spark, data_dir), {CREDIT_CARD: "won_on"}, settings
    )
    return compute_removal_effects(count_transitions(touches, conversions))
