"""quadlens: profile RDF quad dumps and analyse the text of their literals on Spark.

Layers:

* ``quadlens.functions`` - ``Column -> Column`` expressions: term parsing and printing,
  tokenizer pieces, feature hashing, XML Schema lexical checks.
* ``quadlens.sources`` - dump text and table readers, sinks, versioned outputs.
* ``quadlens.operators`` - ``DataFrame -> DataFrame`` steps: ingest, graph profile, literal
  statistics, text features, crawl bookkeeping, graph algorithms, similarity, learning.
* ``quadlens.plans`` - whole jobs and the named queries over a folder of tables.
* ``quadlens.streaming`` - the same ingest and aggregates as Structured Streaming queries.
"""
