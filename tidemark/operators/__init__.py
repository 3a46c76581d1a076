"""Generic DataFrame operators. None of them mentions a shop column; entity specs
and column names come in as arguments."""
