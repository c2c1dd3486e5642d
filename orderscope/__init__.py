"""orderscope: marketplace order analytics on Apache Spark.

Raw order, customer, item, payment, review and product feeds go in; a fact
table with one row per delivered order and the business reports built on it
come out.  Every report is a DataFrame plan made of built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the scans and
plans the shuffles.
"""

from orderscope.sources.tables import Tables, as_tables, load_tables

__all__ = ["Tables", "as_tables", "load_tables"]
