"""Structured Streaming jobs over the order topics.

``pipeline`` keeps the orders store, the stored completions, the quarantine
and the customer outbox from one micro-batch stream of both topics.
``order_log`` keeps the first usable message per order id, and ``monitors``
aggregates the topics with Spark's checkpointed state.
"""
