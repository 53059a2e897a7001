"""clickstar: a PySpark clickstream engine.

It validates and archives raw JSON web events, enriches them with place, agent, referrer, product
and calendar attributes, loads them into a replay-safe star schema (batch or Structured Streaming),
reports on shop traffic, and evaluates health rules over broker, worker and table telemetry.
"""

__version__ = "0.1.0"
