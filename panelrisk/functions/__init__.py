"""Column expressions for row-level calculations that run entirely in the JVM."""
