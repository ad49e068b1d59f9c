"""Predefined queries: each takes a SparkSession and a data directory, and returns a DataFrame.

Terminology: an *order* is a row of ``shop_orders`` with a customer and a date. The *cutoff* is one
churn period (90 days) before the latest order, and a customer's *history* is their orders strictly
before it. A *run* is the set of valid scores from one model at one cutoff.

Where a query can be expressed in SQL, an accompanying ``*_SQL`` constant provides a DuckDB
reference implementation. It favours clarity over scalability, and tests check the query against it.
"""
