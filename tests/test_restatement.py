"""Places of loaded facts after a change of the geolocation data."""

import datetime as dt
import tempfile
from clickstar.operators.enrich import Lookups
from clickstar.operators.restatement import moved_facts


def test_decoded_addresses_spare_the_documents(spark, sf0001):
    # a made-up event from an address of the first range
    address = spark.read.parquet(f"{sf0001}/ip_ranges.parquet").where("ip_from NOT LIKE '%:%'").first().ip_from
    archive = spark.createDataFrame([("e1", address)], "doc_id string, ip string")
    facts = spark.createDataFrame([("e1", "elsewhere")], "event_id string, location_id string")
    assert [r.event_id for r in moved_facts(facts, archive, Lookups.load(spark, sf0001, agents=False)).collect()] == ["e1"]
