"""Column expressions: JSON text of any Spark value and warehouse type rules."""
