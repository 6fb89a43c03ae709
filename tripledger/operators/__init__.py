"""DataFrame-to-DataFrame transformations, independent of the data source."""
