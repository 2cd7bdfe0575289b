"""Domain jobs: each function takes (spark, root) where root is the folder holding the
tables, binds the operators to those tables and returns the result DataFrame."""
