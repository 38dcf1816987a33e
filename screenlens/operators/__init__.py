"""Generic DataFrame operators with no film-specific logic. All are skew-safe: none sends a hot key to a single task."""
