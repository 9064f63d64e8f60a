"""DataFrame-to-DataFrame operators over canonical order, event and quote tables."""
