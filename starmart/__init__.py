"""starmart: a Spark-native retail star-schema loader and sales analytics library.

Raw retail sources (legacy users, payment cards, store records, the product
catalogue, sale moments and order lines) are cleaned with native Spark column
expressions, conformed into a star schema (one fact, five dimensions), checked
for key violations, and analysed with DataFrame aggregations.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
