"""Readers and writers: message envelopes (Kafka or files), lookup tables and star-table sinks."""
