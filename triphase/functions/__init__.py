"""Column-level functions: time parsing, electrical formulas, load profiles, statistics."""
