"""Column expressions: result codes and labels, ratings, URLs."""
