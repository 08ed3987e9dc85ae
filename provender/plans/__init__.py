"""Multi-step jobs that persist and publish their results."""
