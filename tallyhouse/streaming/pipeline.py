"""The order pipeline as deployed: land the stream and keep the dated report current.

Both streaming queries read the same record source and keep their own
checkpoints below one lake folder, so either can be restarted on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import DEFAULT_CATEGORIES, DEFAULT_ZONE
from tallyhouse.streaming.ingest import deduplicated_stream_ingest
from tallyhouse.streaming.revenue import stream_report_upsert


@dataclass(frozen=True)
class LakeLayout:
    """Where the pipeline keeps its tables and checkpoints."""

    root: str

    @property
    def orders(self) -> str:
        return f"{self.root}/order_items"

    @property
    def report(self) -> str:
        return f"{self.root}/dated_hourly_sales"

    @property
    def report_state(self) -> str:
        return f"{self.root}/_state/report"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def start_order_pipeline(spark: SparkSession, records: DataFrame, products: DataFrame, lake: str,
                         zone: str = DEFAULT_ZONE, categories=DEFAULT_CATEGORIES,
                         available_now: bool = False):
    """Start landing (each record once) and the dated report upsert; return both queries."""
    layout = LakeLayout(lake.rstrip("/"))
    landing = deduplicated_stream_ingest(spark, records, layout.orders, layout.checkpoint("landing"),
                                         available_now=available_now)
    report = stream_report_upsert(spark, records, products, layout.report, layout.report_state,
                                  layout.checkpoint("report"), zone, categories, available_now=available_now)
    return landing, report
