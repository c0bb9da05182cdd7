"""Jobs that take storage paths, compose operators and write the results. Each is safe to rerun after an interruption."""
