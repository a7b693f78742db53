"""Marketplace operations analytics on Spark.

Typed marketplace tables (customers, sellers, products, category translations, orders,
order lines, payments, reviews) go in; data-quality audits, constraint checks, revenue,
delivery, seller and category KPIs, dashboard figures and late-delivery alerts come out,
each as a lazy Spark DataFrame built from the DataFrame API.

Layout:

- ``marketlens.schema``: declared table schemas, keys, references and text limits.
- ``marketlens.sources``: Parquet, CSV and JDBC readers and table writers.
- ``marketlens.functions``: column expressions (week labels, exact rounding, status tests).
- ``marketlens.operators``: DataFrame-to-DataFrame operators (KPIs, audits, checks, rankings,
  alerts, order dedup and merge, approximate counts, the salted join for hot keys).
- ``marketlens.plans``: jobs that read a folder of tables and run operators end to end.
- ``marketlens.streaming``: Structured Streaming monitors that keep KPIs current.
- ``marketlens.session``: session settings for large clusters and the shared work folder.
- ``python -m marketlens``: the command line over the jobs.
"""

__version__ = "0.1.0"
