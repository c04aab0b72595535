import corpus_pipeline
from quiver.llm.texts import stored
from quiver.sources.collections import read_table
from tests.llm.rows import documents


def test_each_stage_keeps_columns_and_drops_only_what_it_should(spark, tables):
    docs = read_table(spark, tables, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tables), "stage")
        sizes.append(docs.count())
        if name != "word pieces":
            assert docs.columns == columns
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == sizes[-2] > sizes[0] / 2


def test_empty_documents(spark, tables):
    docs = documents(spark, []).withColumnRenamed("word", "lang")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
    assert docs.count() == 0
