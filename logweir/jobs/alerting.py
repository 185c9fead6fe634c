"""Alerting pipeline from the log topic to incidents: the main job plus an error-rate alert on its metric writes."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from itertools import cycle

from pyspark.sql import DataFrame

from logweir.operators.alerts import ERROR_RATE_RULE, AlertRule
from logweir.schemas import METRIC_WRITE
from logweir.sources.feed import Feed
from logweir.sources.stores import Stores
from logweir.sources.table import Batch
from logweir.streaming.alerts import AlertMonitor
from logweir.streaming.processor import PolledProcessor


class AlertingPipeline:
    """Two streaming queries with separate checkpoints, connected by a feed of metric writes.

    The feed and the ``incidents`` table are stored under ``folder``. Extra ``options`` are passed to the main job.
    """

    def __init__(
        self,
        stores: Stores,
        folder: str,
        checkpoint: str,
        rule: AlertRule = ERROR_RATE_RULE,
        **options: object,
    ) -> None:
        spark = stores.dead_letters.spark
        self._writes = Feed(spark, f"{folder}/metric_writes", METRIC_WRITE)
        self.main_job = PolledProcessor(
            stores, checkpoint, metric_feed=self._writes, **options
        )
        self.monitor = AlertMonitor(
            spark, f"{folder}/incidents", f"{checkpoint}/alert", rule, looks_ahead=True
        )

    def run(
        self,
        records: DataFrame,
        interval: str | None = None,
        after_batch: Callable[[Batch], None] | None = None,
    ) -> None:
        """Trigger both queries every ``interval`` until one terminates. If unset, process available data and return."""
        main_query = self.main_job.start(records, interval, after_batch)
        if not interval:
            main_query.awaitTermination()
            self.monitor.start(self._writes.stream()).awaitTermination()
            return
        with ExitStack() as stack:
            stack.callback(main_query.stop)
            alert_query = self.monitor.start(self._writes.stream(), interval)
            stack.callback(alert_query.stop)
            for query in cycle([main_query, alert_query]):
                if query.awaitTermination(timeout=1):
                    return
