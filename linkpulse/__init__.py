"""linkpulse: link-graph ranking and social-stream analytics on Spark.

Every operator is a function from DataFrames to DataFrames, built from the
DataFrame API so that Catalyst plans it. Where batch and streaming plans must
differ, the function branches on ``df.isStreaming``. Query functions in
``linkpulse.plans`` read a folder of Parquet tables and return a DataFrame.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let executors run this package's pandas functions without installing it.

    Functions handed to ``mapInPandas`` / ``applyInPandas`` are pickled by
    value (source and all), so a worker that cannot import ``linkpulse`` still
    runs them. Where the package is installed on every node this only costs a
    few extra bytes per task.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
