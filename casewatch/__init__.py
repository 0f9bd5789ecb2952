"""casewatch: Spark-native analytics for case-surveillance extracts.

Loads wide, dirty, semicolon-separated notification extracts into a typed,
decoded, de-duplicated case table (in batch or as a file stream), and computes
daily and monthly series, category distributions, growth, rates, data
profiles, and source-file discovery as lazy DataFrame operators.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
