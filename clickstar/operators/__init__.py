"""DataFrame -> DataFrame operators: decoding, enrichment joins, star builders, reports and
telemetry checks. None of them performs I/O."""
