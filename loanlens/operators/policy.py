"""Credit decisions from default scores.

Decisions are plain column expressions, so they work unchanged on a
streaming frame. A missing score gives a missing decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import unpivot_columns, zero_divide

CLIENT = "SK_ID_CURR"
LABEL = "TARGET"
SCORE = "score"

# Decision labels as the credit team records them.
ACCEPTED = "ACEPTADO"
REJECTED = "RECHAZADO"
ACCEPT = "Aceptar"
REVIEW = "Revisión manual"
REJECT = "Rechazar"

REJECT_CUT = 0.59
REVIEW_CUT = 0.30


def binary_decision_expr(score: Column, cut: float = REJECT_CUT) -> Column:
    """``RECHAZADO`` at or above the cut, ``ACEPTADO`` below it."""
    return (F.when(score >= F.lit(cut), F.lit(REJECTED))
            .when(score < F.lit(cut), F.lit(ACCEPTED)))


def policy_decision_expr(score: Column, review_cut: float = REVIEW_CUT,
                         reject_cut: float = REJECT_CUT) -> Column:
    """Three-way policy: accept, manual review, reject."""
    return (F.when(score >= F.lit(reject_cut), F.lit(REJECT))
            .when(score >= F.lit(review_cut), F.lit(REVIEW))
            .when(score < F.lit(review_cut), F.lit(ACCEPT)))


def binary_decision(scored: DataFrame, cut: float = REJECT_CUT, key: str = CLIENT,
                    score: str = SCORE) -> DataFrame:
    """``(key, score, decision)`` with the accept / reject rule."""
    return scored.select(key, F.col(score).alias("score"),
                         binary_decision_expr(F.col(score), cut).alias("decision"))


def decision_policy(scored: DataFrame, review_cut: float = REVIEW_CUT,
                    reject_cut: float = REJECT_CUT, key: str = CLIENT,
                    score: str = SCORE) -> DataFrame:
    """``(key, score, decision)`` with the three-way policy."""
    return scored.select(key, F.col(score).alias("score"),
                         policy_decision_expr(F.col(score), review_cut, reject_cut).alias("decision"))


def policy_summary(scored: DataFrame, review_cut: float = REVIEW_CUT,
                   reject_cut: float = REJECT_CUT, label: str = LABEL,
                   score: str = SCORE) -> DataFrame:
    """Clients, defaults, default rate, share and false-positive share per decision."""
    data = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    totals = data.agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("neg")).first()
    n, neg = int(totals["n"] or 0), int(totals["neg"] or 0)
    per = (data.groupBy(policy_decision_expr(F.col(score), review_cut, reject_cut).alias("decision"))
           .agg(F.count(F.lit(1)).alias("clients"),
                F.sum(F.col(label)).cast("long").alias("defaults"),
                F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("_neg")))
    return per.select("decision", "clients", "defaults",
                      zero_divide(F.col("defaults"), F.col("clients")).alias("default_rate"),
                      zero_divide(F.col("clients"), F.lit(n)).alias("share"),
                      zero_divide(F.col("_neg"), F.lit(neg)).alias("fp_rate"))


def first_per_decision(scored: DataFrame, threshold: float = REJECT_CUT,
                       accepted_key: int | None = None, rejected_key: int | None = None,
                       key: str = CLIENT, score: str = SCORE) -> DataFrame:
    """One example client each side of the threshold: the smallest key below
    it and the smallest at or above it. A given key replaces its side's pick;
    a side with no client gives no row."""
    data = scored.where(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
    side = binary_decision_expr(F.col(score), threshold)
    picks = (data.groupBy(side.alias("decision"))
             .agg(F.min(key).alias(key), F.min_by(F.col(score), F.col(key)).alias("score")))
    chosen = {ACCEPTED: accepted_key, REJECTED: rejected_key}
    for decision, k in chosen.items():
        if k is None:
            continue
        given = (scored.where(F.col(key) == F.lit(k))
                 .select(F.lit(decision).alias("decision"), F.col(key), F.col(score).alias("score"))
                 .limit(1))
        picks = picks.where(F.col("decision") != F.lit(decision)).unionByName(given)
    return picks.select("decision", key, "score")


# Attributes by which the policy is audited.
AUDITED = ("CODE_GENDER", "NAME_EDUCATION_TYPE", "NAME_INCOME_TYPE", "NAME_FAMILY_STATUS", "OCCUPATION_TYPE")


def audit_by_group(scored: DataFrame, variables: tuple[str, ...] = AUDITED, review_cut: float = REVIEW_CUT,
                   reject_cut: float = REJECT_CUT, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """For every value of each variable: clients, defaults, the share of each decision, the share of
    non-defaulters rejected and of defaulters accepted. Clients without a value form a group of their own."""
    decided = scored.withColumn("_decision", policy_decision_expr(F.col(score), review_cut, reject_cut))
    decision, bad = F.col("_decision"), F.col(label) == 1

    def count(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    clients, defaults = F.count(F.lit(1)), count(bad)
    return (unpivot_columns(decided, list(variables), [label, "_decision"])
            .groupBy(F.col("column_name").alias("variable"), "value")
            .agg(clients.alias("clients"), defaults.alias("defaults"),
                 *[zero_divide(count(decision == d), clients).alias(f"{name}_share")
                   for name, d in (("accepted", ACCEPT), ("review", REVIEW), ("rejected", REJECT))],
                 zero_divide(count(~bad & (decision == REJECT)), count(~bad)).alias("fp_rate"),
                 zero_divide(count(bad & (decision == ACCEPT)), defaults).alias("missed_rate")))
