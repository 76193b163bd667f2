"""skymart: a PySpark warehouse and reporting library for airline flight data.

Stages delivered flight files and yearly carrier and airport lists, loads them
incrementally into a star schema with stable surrogate keys, and reports on
delays, distances, traffic and cancellations.
"""

__version__ = "0.1.0"
