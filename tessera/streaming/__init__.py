"""Structured Streaming versions of the jobs.

Sources are folders where files land; every job keeps a checkpoint, so a
stopped query resumes where it left off without losing or repeating input.

* Stateless jobs (filters, conversions) append to a file sink, whose commit
  log makes each output file visible exactly once.
* Stateful jobs (running counts) run in update mode. Each micro-batch writes
  the keys it changed, with their new totals, into a folder named by its batch
  id; a replayed batch rewrites the same folder with the same rows. The current
  result is, per key, the row of the latest batch (``latest_state``).

State lives in Spark's state store. For large state (the hourly hashtag windows
keep one counter per hour and hashtag) set
``spark.sql.streaming.stateStore.providerClass`` to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider`` so
that state is kept on local disk rather than on the JVM heap.
"""

from tessera.streaming.jobs import (
    latest_state,
    run_until_caught_up,
    stream_geotag_posts,
    stream_hashtag_window_counts,
    stream_host_alerts,
    stream_keyword_counts_by_county,
    stream_log_counts_by_code,
    stream_log_filter_by_code,
    stream_prepare_sightings,
)

__all__ = [
    "latest_state", "run_until_caught_up", "stream_geotag_posts", "stream_hashtag_window_counts",
    "stream_host_alerts", "stream_keyword_counts_by_county", "stream_log_counts_by_code", "stream_log_filter_by_code",
    "stream_prepare_sightings",
]
