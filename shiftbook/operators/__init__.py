"""DataFrame transformations shared by the jobs, reports, streams and models."""
