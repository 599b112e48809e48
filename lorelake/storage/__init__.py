"""Storage for job output: scratch space on the shared file system and atomically published tables."""
