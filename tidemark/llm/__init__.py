"""Operators for preparing language-model training data: scoring, language
identification, quality, deduplication, decontamination, mixing, token output
and sharding. Each module holds one operator; ``jobs`` applies them to the
``documents`` table."""
