"""Reading and writing: lake tables, change messages, landing CSV and JDBC."""
