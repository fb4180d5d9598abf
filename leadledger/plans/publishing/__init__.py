"""End-to-end refresh runs and their published outputs."""
