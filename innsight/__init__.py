"""innsight: a Spark warehouse and analytics library for hotel bookings."""
