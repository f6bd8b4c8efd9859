"""Preparation of text corpora for training: filtering, near copies, leaks, personal data,
licences, languages, scoring, packing, token files and exact vector search.

Operators take DataFrames; ``queries`` applies them to the tables under a location.
"""
