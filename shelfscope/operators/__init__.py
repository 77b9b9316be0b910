"""DataFrame-to-DataFrame operators: cleaning, gold models, reports, rules, monitoring."""
