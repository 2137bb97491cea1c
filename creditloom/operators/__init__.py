"""DataFrame-to-DataFrame transformations; the plans handle reading and publishing."""
