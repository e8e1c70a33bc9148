"""DataFrame -> DataFrame operators of the layered load."""
