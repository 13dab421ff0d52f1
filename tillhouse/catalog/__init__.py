"""SQL catalog for the lake: schema discovery, table registration and analyst queries."""
