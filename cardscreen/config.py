"""Screening rule parameters, verdict statuses and reason codes."""

from dataclasses import dataclass

# Statuses. Matching is exact, so a value with different case or padding matches neither.
GENUINE = "GENUINE"
FRAUD = "FRAUD"

# Verdict reason codes, in rule evaluation order.
LOW_SCORE = "LOW_SCORE"
OVER_UCL = "OVER_UCL"
SPEED = "SPEED"
OK = "OK"

# Prevents floating-point error from declining an amount that equals its limit.
AMOUNT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rules:
    """Parameters of the three screening rules.

    Attributes:
        recent_n: Number of latest genuine payments used to compute a card's limit, including ties.
        sigmas: Number of population standard deviations added to their mean to get the limit.
        min_score: Minimum credit score required for approval.
        max_speed: Maximum plausible travel speed between two payments, in km/s.
    """

    recent_n: int = 10
    sigmas: float = 3.0
    min_score: int = 200
    max_speed: float = 0.25

    def __post_init__(self) -> None:
        if self.recent_n < 1:
            raise ValueError(f"recent_n must be at least 1, not {self.recent_n}")
        if self.sigmas < 0 or self.max_speed < 0:
            raise ValueError("sigmas and max_speed must not be negative")


DEFAULT_RULES = Rules()
