"""DataFrame-to-DataFrame transformations, independent of paths, stores and jobs."""
