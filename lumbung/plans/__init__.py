"""Multi-step jobs that checkpoint their progress and resume after an interruption."""
