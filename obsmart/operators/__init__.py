"""Table operators that take DataFrames and return a DataFrame without publishing anything.

Grouping falls into two cases. Incoming data can be arbitrarily skewed by series, key, batch, request or
endpoint, so these groups use map-side partial aggregation or are split by ``skew``. In the stored facts, a
series has at most one row per calendar day, so a window partitioned by series stays small regardless of
table size.
"""
