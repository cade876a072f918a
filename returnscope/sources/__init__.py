"""I/O utilities for reading inputs, writing outputs and persisting intermediate results."""
