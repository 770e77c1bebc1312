"""Statistical models that take and return DataFrames. Like operators, they are site-agnostic."""
