"""Tillhouse: a multi-channel retail lakehouse on PySpark.

The package is organized into ``functions`` (column expressions), ``operators`` (generic DataFrame algorithms),
``sources`` (file I/O), ``plans`` (batch jobs) and ``streaming`` (incremental jobs).
"""

__version__ = "0.1.0"
