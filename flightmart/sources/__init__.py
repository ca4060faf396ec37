"""I/O for input tables, delimited files, transactional tables, reports and scratch storage."""
