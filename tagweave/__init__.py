"""tagweave: a Spark-native engine that tags users from stored SQL queries.

A tag catalog names tags, the stored query that computes each one and
optional rules that recode raw values to labels. From it the library
computes one day of every enabled tag, merges the day's tags into a wide
profile with one row per user, publishes that profile to a serving copy and
builds exact bitmap indexes from each tag value to the users holding it.
Every step is a DataFrame plan; every stored day can be rebuilt by rerunning.
"""

__version__ = "0.1.0"
