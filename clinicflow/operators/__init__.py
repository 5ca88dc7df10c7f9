"""DataFrame operators of the appointment report and the extract feeds."""
