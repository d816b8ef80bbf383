"""End-to-end jobs that clean, explore and cluster sold homes."""
