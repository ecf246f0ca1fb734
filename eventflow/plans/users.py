"""Jobs over the user lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.plans.common import USER
from eventflow.session import configure
from eventflow.sources.files import read_json

# Expected result, as DuckDB SQL: users read back from JSON equal the table as a multiset.
USER_DETAILS_SQL = "SELECT id, name, location FROM user_details"


def scan_user_json(spark: SparkSession, path: str) -> DataFrame:
    """Read users delivered as (single-quoted) JSON-lines files under the declared
    schema id, name, location; a left-out field is null."""
    configure(spark)
    return read_json(spark, path, USER)
