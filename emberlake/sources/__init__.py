"""I/O for the Bronze, Silver and Gold layers, CSV text, input tables and shared scratch space."""
