"""Jobs that parse landed REST API responses into tables: paginated trips and a book catalogue."""
