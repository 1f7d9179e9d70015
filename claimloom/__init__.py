"""Health-insurance claims preparation, analysis and modelling on PySpark."""

__version__ = "0.1.0"
