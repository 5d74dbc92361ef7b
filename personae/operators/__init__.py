"""DataFrame -> DataFrame operators of the profile jobs."""
