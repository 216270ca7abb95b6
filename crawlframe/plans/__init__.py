"""Request planning and end-to-end jobs that answer requests from stored pages."""
