"""Year-on-year analytics of tour operators' forward bookings, written as PySpark jobs."""
