"""Structured Streaming jobs: live outreach totals, platform texts and ID credits as rows arrive."""
