"""DataFrame transformations shared by the queries, batch jobs and streaming jobs."""
