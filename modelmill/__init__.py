"""Spark data pipelines for machine learning.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` reads and writes them,
``jobs`` and ``streaming`` run end-to-end workflows, and ``plans`` applies all of these to the standard tables.
"""

__version__ = "0.1.0"
