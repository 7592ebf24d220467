"""Column expressions for raw cells, ids, lists and CSV fields. All of them run inside the JVM."""
