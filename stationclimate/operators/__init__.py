"""DataFrame-to-DataFrame operators over station lines, records and tables."""
