"""Reading and writing logs, uploads and form posts."""
