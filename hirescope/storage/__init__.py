"""File system utilities and atomic commits on shared storage."""
