"""DataFrame-to-DataFrame operators: classification, routing, numbering, checks."""
