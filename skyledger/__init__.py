"""Warehouse loads, reports and analytics for airline bookings on PySpark."""

__version__ = "0.2.0"
