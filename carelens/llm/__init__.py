"""Preparing text for language-model training: extraction, archives, search,
de-duplication, quality, licences, decontamination, mixing and sharding.

Each module holds one operator on DataFrames; ``queries`` applies the operators
to the tables of one folder.  Nothing outside this subpackage imports it.
"""
