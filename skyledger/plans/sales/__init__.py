"""Sales analytics: bookings, revenue and yields."""
