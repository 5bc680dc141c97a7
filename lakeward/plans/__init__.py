"""Prebuilt pipelines that run the library against a telecom customer data lake.

Each plan takes a SparkSession and the folder containing the lake's Parquet tables, and returns a
DataFrame. The input folder is never modified; each run writes its output to a new folder under
``spark.checkpoint.dir``.
"""

from importlib.resources import files


def equivalent_sql(plan_name: str) -> str:
    """Return the DuckDB query that produces the named plan's result from the same tables."""
    return (files(__name__) / "sql" / f"{plan_name}.sql").read_text(encoding="utf-8")
