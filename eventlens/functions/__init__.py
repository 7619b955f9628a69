"""Column expressions (geo, time) and their SQL function registrations."""
