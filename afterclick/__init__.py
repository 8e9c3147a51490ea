"""Conversion feeds and activation analytics on Apache Spark.

A user is *activated* when they sign up and then publish repeatedly within a lookback window. The library identifies
those users, reports their attributed ad clicks to two ad networks, and keeps a ledger to prevent duplicate reporting.
"""

from afterclick.days import DayRange, Schedule
from afterclick.rule import ActivationRule

__all__ = ["ActivationRule", "DayRange", "Schedule"]
