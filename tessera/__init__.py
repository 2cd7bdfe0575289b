"""tessera: tabular analytics on Spark.

Composable DataFrame functions that take a table from raw records to a
decision or a prediction: ingestion with validation, profiling, feature
engineering, experiment statistics, feature selection, model comparison and
monthly panel forecasting.  Every operator is a plain function of DataFrames
built on Spark SQL and MLlib, so the work stays distributed.
"""

__version__ = "0.1.0"


def _ship_with_udfs() -> None:
    """Pickle this package's functions by value, so Python workers need no installed copy."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[__name__])


_ship_with_udfs()
