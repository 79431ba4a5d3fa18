"""docspark: turn folders of documents into deduplicated text and typed invoice fields on Spark.

The package is organised by role:

* ``docspark.functions`` -- ``Column -> Column`` building blocks (hashing, paths, MIME types,
  text normalisation, JSON/variant handling).
* ``docspark.operators`` -- ``DataFrame -> DataFrame`` operators (deduplication, type detection,
  conversion, parsing, extraction, invoice records, connected components).
* ``docspark.sources`` -- file scans and stage tables read or written as streams.
* ``docspark.plans`` -- the six stage compositions and the analytics jobs over their tables.
* ``docspark.streaming`` -- incremental, checkpointed forms of ingest and running aggregates.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value inside UDF closures, so Python workers that
    cannot import ``docspark`` (it is not installed on them) still run its UDFs."""
    import sys
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
