"""The scheduled batch jobs that maintain a store: fact loads, snapshots and the daily run."""
