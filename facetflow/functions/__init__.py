"""Column expressions for the warehouse's cleansing rules.

Each function takes and returns a ``Column`` built only from Spark's native
functions, so the rules run inside whole-stage codegen on the executors and
never call into Python per row.
"""
