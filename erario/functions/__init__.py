"""Column expressions that clean printed text. All are built-ins that run inside the JVM."""
