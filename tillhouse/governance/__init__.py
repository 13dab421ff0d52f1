"""Column-level access control. Access is denied unless a grant allows it."""
