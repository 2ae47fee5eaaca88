"""Load, maintain and analyse short-term rental listings on Apache Spark.

Listings arrive as CSV exports or as an incremental feed of typed records. They are stored in two
data models, a collection of nested documents and a four-table star schema, and both support the
same five market queries. See the README for an overview of the sub-packages.
"""

__version__ = "0.1.0"
