"""Analyses of silver events. Each is a pure DataFrame function that reads only the columns it references."""
