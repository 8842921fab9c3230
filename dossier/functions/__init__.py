"""Column expressions shared by the jobs. All run inside the JVM; none is a Python UDF."""
