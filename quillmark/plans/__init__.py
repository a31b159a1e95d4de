"""End-to-end jobs: enrolment, attribution, evaluation and discovery."""
