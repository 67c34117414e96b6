"""DataFrame -> DataFrame operators: curated tables, event parsing, quality checks and analyses."""
