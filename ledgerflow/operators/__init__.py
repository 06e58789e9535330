"""DataFrame-to-DataFrame operators of the journal builder."""
