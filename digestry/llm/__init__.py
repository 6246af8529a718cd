"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to whole tables and derives compact digests.
"""
