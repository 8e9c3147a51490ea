"""Reusable DataFrame transformations, independent of where inputs and outputs are stored.

The input may be heavily skewed by any user, click id or duplicated row. Operators therefore aggregate before shuffling,
use the ``skew`` joins wherever a key can have unbounded rows, and partition a window by user only after reducing each
user to a bounded number of rows.
"""
