"""DataFrame-to-DataFrame steps that the plans compose."""
