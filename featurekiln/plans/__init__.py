"""Feature jobs, retrieval, serving, quality, monitoring and training plans."""
