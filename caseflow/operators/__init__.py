"""DataFrame-to-DataFrame operators of the case-flow domain."""
