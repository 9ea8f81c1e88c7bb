"""facetflow: a Spark warehouse for a jewellery shop's clickstream.

Raw tracker events, a crawled product catalog, IP geography and a currency
rate sheet are turned into a sales star schema (eight dimensions and one
incrementally maintained fact), four reports, data-quality checks and
operational diagnostics.  Every job is a DataFrame-to-DataFrame function built
from Spark's built-in expressions, so Catalyst can push filters and column
selections into the Parquet scans and keep the work inside whole-stage codegen.
"""

__all__ = ["__version__"]

__version__ = "0.2.0"
