"""Text corpus preparation for LLM training: filtering, deduplication, mixing, tokenization and search.

Each module implements one operator. :mod:`feedgate.llm.jobs` applies them to a data directory. The rest of
the library does not depend on this package.
"""
