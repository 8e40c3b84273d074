"""Batch, streaming and generation jobs for web-shop order and fraud-alert histories.

Every public function builds a lazy Spark ``DataFrame`` from the histories (or runs a
job that writes one); only the sinks and the job functions in ``orderlens.plans`` and
``orderlens.streaming`` trigger Spark actions.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
