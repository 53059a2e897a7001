import corpus_pipeline
from clickstar.sources.tables import read_table


def test_stages_keep_the_columns_and_shard_the_rest(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == [*docs.columns, "shard", "slot"]
    rows = out.collect()
    assert rows and {r.shard for r in rows} <= set(range(8))
    homes = {}
    assert all(homes.setdefault(r.text, r.shard) == r.shard for r in rows)


def test_every_stage_takes_odd_and_empty_tables(spark, sf0001, odd_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs, sf0001).count() > 0
        assert stage(spark, odd_docs.limit(0), sf0001).count() == 0
