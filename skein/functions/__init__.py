"""Column expressions used by the operators: codecs, text rendering, trace context."""
