"""DataFrame-to-DataFrame operators; each works on batch and, where it makes sense, streaming input."""
