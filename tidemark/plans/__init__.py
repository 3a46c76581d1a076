"""The shop warehouse expressed with tidemark's operators."""
