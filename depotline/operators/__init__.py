"""DataFrame operators shared by the models and jobs."""
