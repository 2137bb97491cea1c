"""Credit-risk analytics on Spark for lenders who serve borrowers without a bureau record."""

__version__ = "0.1.0"
