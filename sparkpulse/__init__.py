"""sparkpulse: product analytics and experimentation on Spark DataFrames.

Operators are plain functions from DataFrames to a DataFrame. Jobs in
``sparkpulse.plans`` bind them to a folder of Parquet tables.
"""

from sparkpulse.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
