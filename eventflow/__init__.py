"""eventflow: event-stream analytics as composable Spark DataFrame operators.

Every operator takes and returns a DataFrame and works the same on a batch
DataFrame and on a Structured Streaming one.  The named jobs in
``eventflow.plans`` combine them into the device, ad, word, session, roster and
counter pipelines; each job takes ``(spark, tables_dir)`` and returns its result
as a DataFrame.
"""

from eventflow.session import configure, scratch_dir

__all__ = ["configure", "scratch_dir"]
