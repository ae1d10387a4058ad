"""Column expressions. All are made of built-in functions and stay inside the JVM."""
