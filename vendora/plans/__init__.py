"""The marketplace sales model: cleaning, star schema, loads and reports."""
