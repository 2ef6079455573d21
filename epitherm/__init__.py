"""Spark jobs for climate features, outbreak modeling and outbreak scoring.

``functions`` build column expressions, ``operators`` transform DataFrames or fit values from them,
``sources`` read and write storage, and ``plans`` and ``streaming`` contain the runnable jobs.
"""

__version__ = "0.1.0"
