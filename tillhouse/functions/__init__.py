"""Column expressions. They start no job and run inside the JVM."""
