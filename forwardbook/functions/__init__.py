"""Business rules and utilities shared across jobs."""
