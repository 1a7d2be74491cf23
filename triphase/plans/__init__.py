"""Report plans: the Gold summaries and the reports built on them."""
