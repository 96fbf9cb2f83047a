"""settlecast: estimate late-settling business metrics on Spark.

Audience metrics arrive the day after the activity, ad revenue settles days
later.  The package turns a raw delivery log into a current state, forecasts a
revenue rate per publisher, trains forest regressors on the settled days and
reconciles predictions with actuals into a report.  Every step is a DataFrame
in, DataFrame out function, so the whole flow runs as Spark jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends Python code to
    workers, so pandas UDFs run even where the package is not installed on the
    executors (installing it there, e.g. with ``--py-files``, works as well)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
