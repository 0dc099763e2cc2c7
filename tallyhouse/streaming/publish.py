"""Publishing the landed order table as a stream of priced order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.plans.publish import order_messages


def stream_publish_orders(orders: DataFrame, products: DataFrame, checkpoint: str, *,
                          kafka: dict | None = None, topic: str = "orders",
                          topic_folder: str | None = None, available_now: bool = False):
    """Publish each new order row once as a JSON message, resuming from the checkpoint.

    With ``kafka`` options the messages go to the topic; with ``topic_folder``
    they are appended to a Parquet table of (key, value) rows instead.
    """
    messages = order_messages(orders, products)
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if kafka is not None:
        sink = {k: v for k, v in kafka.items() if k not in ("subscribe", "startingOffsets")}
        writer = writer.format("kafka").options(**sink).option("topic", topic)
    elif topic_folder is not None:
        writer = writer.format("parquet").option("path", topic_folder)
    else:
        raise ValueError("give kafka options or a topic folder")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
