"""Shop orders: recent-user spend report, data-quality audits, typed load, generator."""
