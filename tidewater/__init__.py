"""tidewater: event analytics on Spark for sensor streams and event tables.

Running aggregates, time, session and count windows, window and interval
joins, Top-N, stateful alerts, late-data handling, changelogs, user-defined
functions and file, topic, JDBC and catalog input and output, as DataFrame
functions on Spark SQL and Structured Streaming.
"""

import sys as _sys


def _send_code_with_tasks() -> None:
    """Pickle this package's functions by value when Spark ships them to Python workers.

    Column functions and per-task maps defined here then run on executors
    that do not have the package installed.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_send_code_with_tasks()
