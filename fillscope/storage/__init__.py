"""Table storage and transactional commits for the jobs."""
