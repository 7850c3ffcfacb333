"""DataFrame-to-DataFrame operators; each works on batches, and the stateless ones on streams too."""
