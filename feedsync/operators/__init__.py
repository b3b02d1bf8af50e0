"""Planning operators: DataFrame in, DataFrame out, built-in expressions, no side effects."""
