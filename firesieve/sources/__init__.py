"""Readers for the log, alert, mail and poll tables and for raw text logs."""
