"""DataFrame-to-DataFrame operators: text, log counts, quality reports, estimates."""
