"""Operators that prepare text for training language models, each on whole tables of any size.

Module by module: language identification, quality classification, near-duplicate
detection, benchmark decontamination, sequence packing, page text extraction, sharding,
document fingerprints, token files and URL rules.  ``jobs`` applies them to stored tables.
"""
