"""The catalogue of named jobs: each maps to a function ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickstar.plans import daily_load, events, monitors, reports
from clickstar.streaming import alerts, live, relay, star_load

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    # Raw messages: scan, validation, decoding, relay and archive.
    "message_stream_scan": relay.message_stream_scan,
    "event_decode": events.event_decode,
    "payload_validation": events.payload_validation,
    "event_relay": relay.event_relay,
    "raw_event_archive": relay.raw_event_archive,
    "archive_rejects": events.archive_rejects,
    "event_field_inventory": relay.event_field_inventory,
    "duplicate_event_ids": events.duplicate_event_ids,
    # Enrichment and lookups.
    "enriched_events": events.enriched_events,
    "ip_geolocation": events.ip_geolocation,
    "agent_families": events.agent_families,
    # Star schema.
    "star_schema_load": star_load.star_schema_load,
    "star_load_audit": star_load.star_load_audit,
    "load_dim_store": events.load_dim_store,
    "load_dim_referrer": events.load_dim_referrer,
    "load_dim_location": events.load_dim_location,
    "load_dim_time": events.load_dim_time,
    "load_dim_os": events.load_dim_os,
    "load_dim_browser": events.load_dim_browser,
    "load_dim_product": events.load_dim_product,
    "load_dim_campaign": star_load.load_dim_campaign,
    "star_daily_load": daily_load.star_daily_load,
    "load_fact_event": events.load_fact_event,
    "backfill_dim_product": events.backfill_dim_product,
    "backfill_dim_time": events.backfill_dim_time,
    "fact_orphan_keys": events.fact_orphan_keys,
    "enrichment_coverage": events.enrichment_coverage,
    # Reports.
    "top_products": reports.top_products,
    "live_top_products": live.live_top_products,
    "approx_top_products": events.approx_top_products,
    "geo_trends": reports.geo_trends,
    "live_geo_trends": live.live_geo_trends,
    "geo_rollup": reports.geo_rollup,
    "store_traffic": reports.store_traffic,
    "live_store_traffic": live.live_store_traffic,
    "top_products_per_store": reports.top_products_per_store,
    "top_products_per_country": reports.top_products_per_country,
    "store_hourly_traffic": reports.store_hourly_traffic,
    "weekday_traffic": reports.weekday_traffic,
    "daily_event_trend": reports.daily_event_trend,
    "store_daily_traffic": reports.store_daily_traffic,
    "product_daily_views": reports.product_daily_views,
    "referrer_traffic": reports.referrer_traffic,
    "browser_os_share": reports.browser_os_share,
    "event_type_counts": reports.event_type_counts,
    "product_event_mix": reports.product_event_mix,
    "store_country_matrix": reports.store_country_matrix,
    "store_event_type_cube": reports.store_event_type_cube,
    "device_sessions": reports.device_sessions,
    "session_entry_pages": reports.session_entry_pages,
    "abandoned_carts": reports.abandoned_carts,
    "funnel_conversion": reports.funnel_conversion,
    "referrer_conversion": reports.referrer_conversion,
    "visitor_identities": reports.visitor_identities,
    "next_products": reports.next_products,
    "recommendation_performance": reports.recommendation_performance,
    "search_demand": reports.search_demand,
    "daily_sales": reports.daily_sales,
    "order_attribution": reports.order_attribution,
    "visitor_retention": reports.visitor_retention,
    "approx_distinct_devices_by_store": events.approx_distinct_devices_by_store,
    "approx_distinct_ips_by_country": events.approx_distinct_ips_by_country,
    "arrival_delay_quantiles": events.arrival_delay_quantiles,
    # Telemetry health.
    "kafka_health_check": monitors.kafka_health_check,
    "spark_health_check": monitors.spark_health_check,
    "ingest_growth_check": monitors.ingest_growth_check,
    "health_alert_feed": monitors.health_alert_feed,
    "live_health_alerts": alerts.live_health_alerts,
    "daily_alert_counts": monitors.daily_alert_counts,
    "topic_presence": monitors.topic_presence,
    "offset_totals": monitors.offset_totals,
    "throughput_stall": monitors.throughput_stall,
    "stall_episodes": monitors.stall_episodes,
    "partition_lag": monitors.partition_lag,
    "consumer_lag": monitors.consumer_lag,
    "lag_breach_episodes": monitors.lag_breach_episodes,
    "consumer_lag_hourly_peak": monitors.consumer_lag_hourly_peak,
    "ingest_freshness": monitors.ingest_freshness,
    "worker_count": monitors.worker_count,
    "worker_memory": monitors.worker_memory,
    "worker_memory_daily_peak": monitors.worker_memory_daily_peak,
    "topic_ingest_rate": monitors.topic_ingest_rate,
    "offset_resets": monitors.offset_resets,
}
