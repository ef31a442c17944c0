"""DataFrame operators: conformance, nested values, merges, replay safety and sinks."""
