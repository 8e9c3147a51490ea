"""The activation rule and its column predicates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from afterclick.days import DAY_US, HOUR_US

# The tracker's names for the rule's two activities, and its placeholder user id for anonymous visitors.
SIGN_UP = "Floodlight - Sign Up Completed"
PUBLISH = "Floodlight - Publish Completed"
UNDEFINED_USER = "undefined"


@dataclass(frozen=True)
class ActivationRule:
    """Criteria for a user to count as activated on day D.

    The rule applies to the user's events in ``[D - lookback_days, D]``. A publish *qualifies* if it is strictly after
    the earliest sign-up in that window. At least ``min_repeats`` qualifying publishes must have a non-null date, and
    the last qualifying publish, dated or not, must be more than ``min_gap_hours`` after the first. Events are not
    deduplicated.
    """

    signup: str = SIGN_UP
    publish: str = PUBLISH
    lookback_days: int = 7
    min_repeats: int = 2
    min_gap_hours: int = 24
    placeholder_users: tuple[str, ...] = (UNDEFINED_USER,)

    def __post_init__(self) -> None:
        if self.lookback_days < 1 or self.min_repeats < 1 or self.min_gap_hours < 0:
            raise ValueError(
                "lookback_days and min_repeats must be positive, and min_gap_hours must not be negative"
            )

    @property
    def lookback_us(self) -> int:
        """The lookback window length in microseconds."""
        return self.lookback_days * DAY_US

    @property
    def min_gap_us(self) -> int:
        """The minimum gap (exclusive) between the first and last qualifying publish, in microseconds."""
        return self.min_gap_hours * HOUR_US

    def is_valid_user(self) -> Column:
        """Match events whose ``user_id`` is neither null nor a placeholder. The result is never null."""
        user_id = col("user_id")
        has_user_id = user_id.isNotNull()
        return (
            has_user_id & ~user_id.isin(*self.placeholder_users)
            if self.placeholder_users
            else has_user_id
        )

    def is_signup(self) -> Column:
        """Match sign-up events."""
        return col("activity") == self.signup

    def is_publish(self) -> Column:
        """Match publish events."""
        return col("activity") == self.publish

    def is_repeated(self) -> Column:
        """Match progress rows with at least ``min_repeats`` dated publishes."""
        return expr(f"n_dated >= {self.min_repeats}")

    def is_spread(self) -> Column:
        """Match progress rows whose first and last publishes are more than ``min_gap_hours`` apart."""
        return expr(f"last_us - first_us > {self.min_gap_us}")

    def is_met(self) -> Column:
        """Match progress rows that satisfy the activation rule."""
        return self.is_repeated() & self.is_spread()


DEFAULT_RULE = ActivationRule()
