"""Risk tiers and display columns for presenting churn probabilities to the retention team."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, rint, when

DECISION_THRESHOLD = 0.5
HIGH_RISK = 0.6
MEDIUM_RISK = 0.3
RISK_TIERS = ("low", "medium", "high")
DISPLAY_DECIMALS = 4
# Recommended action for the retention team, by risk tier.
ADVICE = {"high": "recommend proactive outreach", "medium": "worth monitoring"}


def round_probability(probability: Column) -> Column:
    """Return the same result as ``round``, using its slow decimal string conversion only near a tie or out of range."""
    scaled = probability * 10.0**DISPLAY_DECIMALS
    nearest = rint(scaled)
    use_fast_path = scaled.between(1, 10**DISPLAY_DECIMALS) & (
        F.abs(scaled - nearest) < 0.499
    )
    return when(use_fast_path, nearest / 10**DISPLAY_DECIMALS).otherwise(
        F.round(probability, DISPLAY_DECIMALS)
    )


def predicts_churn(
    probability: Column, threshold: float = DECISION_THRESHOLD
) -> Column:
    return probability > threshold


def risk_tier(
    probability: Column, high: float = HIGH_RISK, medium: float = MEDIUM_RISK
) -> Column:
    """Map a probability to a risk tier, or to ``unscored`` if it is null. Lower bounds are inclusive."""
    return (
        when(probability.isNull(), "unscored")
        .when(probability >= high, "high")
        .when(probability >= medium, "medium")
        .otherwise("low")
    )


def assessment_columns(probability: Column) -> dict[str, Column]:
    """Build the scoring output columns. The tier uses the rounded probability; the prediction uses the exact one."""
    is_churn = predicts_churn(probability)
    return {
        "churn_probability": round_probability(probability),
        "churn_prediction": is_churn.cast("int"),
        "risk_tier": risk_tier(round_probability(probability)),
        "outcome": when(is_churn, "Likely to churn").when(~is_churn, "Likely to stay"),
    }


def display_columns() -> dict[str, Column]:
    """Build the extra display columns for an assessment: the probability as a percentage and the tier's advice."""
    advice = coalesce(
        *[when(col("risk_tier") == tier, text) for tier, text in ADVICE.items()]
    )
    return {"churn_pct": F.round(col("churn_probability") * 100, 1), "advice": advice}
