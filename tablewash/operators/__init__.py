"""Table operators: DataFrame in, DataFrame(s) out, all lazy."""
