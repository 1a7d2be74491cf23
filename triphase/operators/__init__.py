"""Table operators: cleaning, quality checks, electrical checks, device views."""
