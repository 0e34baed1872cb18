"""Reusable DataFrame operators that the named analyses bind columns to."""
