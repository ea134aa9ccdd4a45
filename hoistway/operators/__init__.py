"""DataFrame-to-DataFrame transformations, independent of table locations and the current time."""
