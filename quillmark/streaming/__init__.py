"""Structured Streaming jobs: enrolment, attribution and profiles kept current as data arrives."""
