"""Named jobs: each takes (spark, folder) where ``folder`` holds the input tables as Parquet
(``event_messages``, ``ip_ranges``, ``ua_rules`` and the telemetry tables) and returns a DataFrame."""
