"""Input readers: fixed-schema tables, delivered CSV feeds and ordered streams."""
