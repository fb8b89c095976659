"""Jobs that read a folder of tables and run operator chains, and the scoped reports."""
