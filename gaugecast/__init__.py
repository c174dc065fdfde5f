"""gaugecast: storm-drain flow forecasting as Spark DataFrame jobs.

Readings from rain and drainage gauges are cleaned, numbered along each
station's series, turned into window features, fitted with ridge or lasso
models from distributed moments, scored in bulk and evaluated on a holdout
window.  Every step is a DataFrame -> DataFrame function that Catalyst plans.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Grouped-map functions are sent to Python workers by value, so workers
    need no installed copy of this package."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
