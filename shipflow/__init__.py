"""shipflow: Spark-native shipment, inventory and demand-forecasting analytics.

Every job is a plain function from DataFrames to a DataFrame. Landed spreadsheet exports
(all-text cells) are cleaned into keyed tables, then analysed, profiled, reported and
forecast for every item and category in one distributed job.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Grouped fits and page parsing run in Python workers; pickling the package by value means
    executors need no separate install of it.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
