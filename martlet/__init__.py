"""martlet: a Spark-native sales data mart and dimensional analytics library.

It loads order-entry tables into a snowflake schema (generated calendar,
placeholder members, quarantined rejects, repeatable upserts), checks its
integrity, and answers dimensional questions on it with plain DataFrame
operations.
"""

__version__ = "0.1.0"
