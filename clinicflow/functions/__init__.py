"""Column expressions used by the appointment and extract jobs."""
