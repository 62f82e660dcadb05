"""End-to-end jobs and reports, each one lazy DataFrame plan."""
