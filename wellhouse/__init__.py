"""A PySpark lakehouse for a well registry and daily oil prices."""

__version__ = "0.1.0"
