"""DataFrame-to-DataFrame operators over learners, logs and the curriculum."""
