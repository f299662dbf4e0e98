"""DataFrame-to-DataFrame steps: parsing, reports, sketches, audits, transforms."""
