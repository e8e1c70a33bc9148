"""Readers and writers of the layers: given tables, bronze objects, silver and gold stores."""
