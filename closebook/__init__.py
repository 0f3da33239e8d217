"""Monthly bookings, recurring-revenue and efficiency reporting on Spark."""

__version__ = "0.1.0"
