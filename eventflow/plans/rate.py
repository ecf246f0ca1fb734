"""Jobs over counter ticks (``timestamp``, ``value``): the rate stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.messages import encode_pair
from eventflow.operators.transforms import multiples
from eventflow.plans.common import run_folder, table
from eventflow.session import configure, join_path
from eventflow.sources.files import read_table
from eventflow.streaming.queries import fan_out, run_to_end, wait_any
from eventflow.streaming.sinks import read_landed_topic, read_output, write_stream, write_topic

FAN_OUT_TOPIC = "multi_query_streams"

# Expected result, as DuckDB SQL for the three counter outputs.
RATE_MULTIPLES_SQL = "SELECT value, 2 * value AS double_value, 3 * value AS triple_value FROM rate_ticks"
RATE_DOUBLES_SQL = "SELECT value, 2 * value AS double_value FROM rate_ticks"
RATE_MESSAGES_SQL = "SELECT CAST(value AS VARCHAR) AS key, CAST(3 * value AS VARCHAR) AS value FROM rate_ticks"


def ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counter ticks as a stream."""
    configure(spark)
    return read_table(spark, table(tables_dir, "rate_ticks"), streaming=True)


def rate_multiples(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every tick's value beside its double and triple, appended per micro-batch."""
    out = multiples(ticks(spark, tables_dir), double_value=2, triple_value=3)
    paths = run_folder(spark, "rate_multiples", run_dir)
    run_to_end(write_stream(out, paths["out"], paths["checkpoint"], mode="append"))
    return read_output(spark, paths["out"])


def run_rate_fan_out(spark: SparkSession, tables_dir: str, servers: str | None = None, run_dir: str | None = None) -> dict[str, str]:
    """Two independent queries off one tick stream definition.

    The message branch sends key = value and value = 3 * value, as text, to
    topic ``multi_query_streams``; the second branch appends value and
    double_value to a table.  Each has its own checkpoint; the job waits until
    either query ends, then for the other.  Returns the output locations.
    """
    source = ticks(spark, tables_dir)
    paths = run_folder(spark, "rate_fan_out", run_dir)
    landing = join_path(paths["root"], "topics")
    doubles = join_path(paths["root"], "doubles")
    queries = fan_out(
        source,
        {
            "messages": lambda s: write_topic(
                encode_pair(s, "value", F.col("value") * 3), FAN_OUT_TOPIC,
                join_path(paths["checkpoint"], "messages"), servers=servers, landing=landing,
            ),
            "doubles": lambda s: write_stream(
                multiples(s, double_value=2), doubles, join_path(paths["checkpoint"], "doubles"), mode="append"
            ),
        },
    )
    wait_any(queries)
    run_to_end(*queries.values())
    return {"landing": landing, "doubles": doubles}


def rate_fan_out(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The message branch of the counter fan-out: key and value (3 * value) as text."""
    out = run_rate_fan_out(spark, tables_dir, run_dir=run_dir)
    landed = read_landed_topic(spark, out["landing"], FAN_OUT_TOPIC)
    return landed.select(F.col("key").cast("string"), F.col("value").cast("string"))


def rate_double_branch(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The second branch of the counter fan-out: value and double_value."""
    return read_output(spark, run_rate_fan_out(spark, tables_dir, run_dir=run_dir)["doubles"])
