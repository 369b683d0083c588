"""I/O for exam tables, report files, versioned tables and scratch storage."""
