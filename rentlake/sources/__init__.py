"""Readers and writers for input tables, snapshot zones, versioned tables, exports and legacy archives."""
