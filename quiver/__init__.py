"""quiver: filtered vector search over Parquet collections, as Spark jobs.

* ``quiver.functions``: vector math as Spark column expressions.
* ``quiver.operators``: filters, one-query and table-scale search, indexes,
  writes, point layouts and record comparison, as DataFrame-to-DataFrame steps.
* ``quiver.sources``: tables, vector-field declarations, snapshots, shared paths.
* ``quiver.streaming``: checkpointed insert, delete and search streams.
* ``quiver.plans``: the jobs over a product collection, ``(spark, tables_dir) -> DataFrame``.
"""
