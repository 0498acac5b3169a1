"""Column expressions shared by the jobs. All of them compile to JVM code."""
