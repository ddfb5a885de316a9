"""DataFrame-to-DataFrame operators; each works on a batch table or a stream."""
