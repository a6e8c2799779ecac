"""DataFrame transformations shared by the batch reports and the streaming jobs."""
