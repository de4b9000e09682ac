"""Transformations and reports that turn raw change feeds into bookings, positions and comparisons."""
