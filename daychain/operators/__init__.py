"""DataFrame-to-DataFrame transformations. Input and output paths are handled by the plans."""
