"""Label measured blocks using the interval rules, and audit those rules.

The rules compile to a single CASE expression, so labelling needs neither a join nor a shuffle.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from paceline.functions import physiology
from paceline.functions.numbers import to_sql_double_literal
from paceline.runtime.sizing import create_small_df
from paceline.operators.joins import lookup, range_salt
from paceline.schemas import ACTIVITY_KEY, BLOCK_KEY
from paceline.settings import (
    DEFAULT_RULES,
    FALLBACK_BANDS,
    FALLBACK_LABELS,
    RULE_MEASURES,
    IntervalRule,
)

INTERVAL_COLUMNS = (
    *BLOCK_KEY,
    "status",
    "start_time",
    "duration",
    "rest",
    "cadence",
    "avg_hr",
    "avg_power",
    "np_power",
    "decoupling",
    "ef",
    "interval_label",
)


def all_labels(rules: Sequence[IntervalRule]) -> list[str]:
    """Return all possible block labels in evaluation order."""
    return [*(rule.label for rule in sorted(rules)), *FALLBACK_LABELS]


def deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicate stored blocks by block key."""
    return blocks.dropDuplicates(BLOCK_KEY)


def with_intensity(blocks: DataFrame) -> DataFrame:
    """Add `intensity`, the block's mean power as a fraction of its ride's `ftp`."""
    return blocks.withColumn(
        "intensity", physiology.intensity(col("avg_power"), col("ftp"))
    )


def _build_range_conditions(
    blocks: DataFrame, range_sets: Sequence[Mapping[str, tuple[float, float]]]
) -> tuple[DataFrame, list[str]]:
    """Return the blocks with helper columns, and a SQL condition on them for each range set.

    Each distinct range is evaluated once, with null measures replaced by NaN, which matches no
    range. This keeps the generated code small enough for the JVM to compile.
    """
    check_names = {}
    for ranges in range_sets:
        for constraint in ranges.items():
            check_names.setdefault(constraint, f"_in_range_{len(check_names)}")
    filled_measures = {
        f"_{name}": coalesce(name, lit(math.nan)) for name in RULE_MEASURES
    }
    range_checks = {
        name: expr(
            f"_{measure} >= {to_sql_double_literal(low)} AND _{measure} <= {to_sql_double_literal(high)}"
        )
        for (measure, (low, high)), name in check_names.items()
    }
    conditions = [
        " AND ".join(map(check_names.get, ranges.items())) for ranges in range_sets
    ]
    return blocks.withColumns(filled_measures).withColumns(range_checks), conditions


def label_blocks(
    blocks: DataFrame, rules: Sequence[IntervalRule] = DEFAULT_RULES
) -> DataFrame:
    """Add `intensity`, `ef`, `interval_label` and the first matching rule's `priority`, if any."""
    top_band_min = math.nextafter(
        max(high for _, high in FALLBACK_BANDS.values()), math.inf
    )
    bands = (
        {"intensity": band}
        for band in [(top_band_min, math.inf), *FALLBACK_BANDS.values()]
    )
    blocks = with_intensity(blocks.drop("ef", "interval_label", "priority"))
    checked, conditions = _build_range_conditions(
        blocks, [*(rule.ranges for rule in sorted(rules)), *bands]
    )
    cases = " ".join(
        f"WHEN {condition} THEN {n}" for n, condition in enumerate(conditions)
    )

    # Wrap the CASE in a generator so it is not inlined into every downstream filter on the label.
    first_match = explode(expr(f"array(CASE {cases} ELSE {len(conditions)} END)"))
    priorities = lit([rule.priority for rule in sorted(rules)]).cast("array<bigint>")
    return checked.withColumn("_first_match", first_match).select(
        *blocks.columns,
        physiology.efficiency_factor(col("np_power"), col("avg_hr")).alias("ef"),
        get(lit(all_labels(rules)), "_first_match").alias("interval_label"),
        get(priorities, "_first_match").alias("priority"),
    )


def relabel_blocks(
    labelled: DataFrame,
    routed: DataFrame,
    rules: Sequence[IntervalRule] = DEFAULT_RULES,
) -> DataFrame:
    """Relabel blocks using their activity's current `ftp`, keeping the `old_label`."""
    current_ftp = routed.select(*ACTIVITY_KEY, col("ftp").alias("current_ftp"))
    updated = lookup(
        labelled, current_ftp, ACTIVITY_KEY, range_salt("interval_id")
    ).withColumns(
        {"old_label": col("interval_label"), "ftp": coalesce("current_ftp", "ftp")}
    )
    return label_blocks(updated, rules).select(*INTERVAL_COLUMNS, "ftp", "old_label")


def count_label_transitions(relabelled: DataFrame) -> DataFrame:
    """Count blocks, seconds, rides and athletes for each pair of old and new labels."""
    transition_key = ["old_label", "new_label"]
    per_athlete = (
        relabelled.withColumnRenamed("interval_label", "new_label")
        .groupBy(*transition_key, "athlete_id")
        .agg(
            count("*").alias("block_count"),
            F.sum("duration").alias("seconds"),
            count_distinct("activity_id").alias("ride_count"),
        )
    )
    totals = [
        F.sum(name).alias(name) for name in ("block_count", "seconds", "ride_count")
    ]
    return per_athlete.groupBy(*transition_key).agg(
        *totals, count("*").alias("athlete_count")
    )


def audit_rules(
    blocks: DataFrame, rules: Sequence[IntervalRule] = DEFAULT_RULES
) -> DataFrame:
    """Count the blocks each rule matches and labels, and find the rule that overrides it most.

    Blocks are pre-aggregated by their set of matching rules, which has low cardinality.
    """
    rules = sorted(rules)
    checked, conditions = _build_range_conditions(
        with_intensity(blocks), [rule.ranges for rule in rules]
    )
    matches = expr(f"array({', '.join(conditions)})").cast("array<boolean>")
    match_totals = checked.groupBy(matches.alias("matches")).agg(
        count("*").alias("blocks"), F.sum("duration").alias("seconds")
    )
    rule_winner_totals = (
        match_totals.withColumn(
            "winner", (array_position("matches", True) - 1).cast("int")
        )
        .select("*", posexplode_outer("matches").alias("rule", "is_match"))
        .where("is_match")
        .groupBy("rule", "winner")
        .agg(F.sum("blocks").alias("blocks"), F.sum("seconds").alias("seconds"))
    )
    is_winner = col("rule") == col("winner")
    overriding_rule = max_by(
        "winner", when(~is_winner, struct("blocks", -col("winner")))
    )
    rule_stats = rule_winner_totals.groupBy("rule").agg(
        F.sum("blocks").alias("matched"),
        F.sum(when(is_winner, col("blocks"))).alias("won"),
        F.sum(when(is_winner, col("seconds"))).alias("won_seconds"),
        get(lit(all_labels(rules)), overriding_rule).alias("lost_to"),
    )
    rules_df = create_small_df(
        blocks.sparkSession,
        [(index, rule.priority, rule.label) for index, rule in enumerate(rules)],
        "rule int, priority bigint, interval_label string",
    )
    return rules_df.join(rule_stats, "rule", "left").drop("rule").fillna(0)
